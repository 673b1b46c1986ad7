"""The nearest place of each point, against a comparison of all with all."""

import math
import random

from roadmart.operators.nearest import nearest_place

SCHEMA = "latitude double, longitude double"


def _metres(a, b):
    (la, oa), (lb, ob) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_matches_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    places = [(draw.gauss(41.8, 0.1), draw.gauss(-87.6, 0.1)) for _ in range(60)] + [(10.0, 179.9999), (89.99, 20.0)]
    points = [(draw.gauss(41.8, 0.2), draw.gauss(-87.6, 0.2)) for _ in range(150)]
    points += [places[0], places[0], (10.0, -179.9999), (89.99, -160.0), (-41.8, 92.4)]  # also across the date line and the pole
    given = spark.createDataFrame([(*p, f"P{k:03}") for k, p in enumerate(places)] + [(*places[0], "A")], SCHEMA + ", place_id string")
    rows = nearest_place(spark.createDataFrame(points, SCHEMA), given).collect()
    assert len(rows) == len(set(points))
    ids = {f"P{k:03}": p for k, p in enumerate(places)} | {"A": places[0]}
    for r in rows:
        point = (r.latitude, r.longitude)
        assert abs(r.distance_m - min(_metres(point, p) for p in places)) < 1e-3
        assert abs(r.distance_m - _metres(point, ids[r.place_id])) < 1e-3
        assert r.place_id != "P000"  # "A" lies at the same coordinates


def test_nothing_to_find(spark):
    points = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (float("nan"), 2.0)], SCHEMA)
    places = spark.createDataFrame([(1.0, 2.5, "x"), (None, 1.0, "y")], SCHEMA + ", place_id string")
    assert nearest_place(points, places.limit(0)).collect() == []
    assert [r.place_id for r in nearest_place(points, places).collect()] == ["x"]
