"""The nearest of many places to each point on the earth, without comparing all with all.

Points are held as points in space, where neither a pole nor the date line is special and the
straight distance orders them as the great circle does.  Space is cut into cubes.  A place is
entered in its own cube and the 26 around it, so a point meets every place within one edge
length in its own cube.  Points that find none so near go on to cubes four times as wide.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.session import stored

EARTH_RADIUS_M = 6_371_000.0
_GROWTH = 4


def great_circle_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance in metres on a sphere between two points given in degrees (haversine formula)."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _in_space(rows: DataFrame, prefix: str) -> DataFrame:
    """``rows`` with the place in space, in metres, of their latitude and longitude."""
    lat, lon = F.radians(f"{prefix}lat"), F.radians(f"{prefix}lon")
    return rows.withColumns({f"{prefix}x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
                             f"{prefix}y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
                             f"{prefix}z": EARTH_RADIUS_M * F.sin(lat)})


def _cube(prefix: str, edge: float, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    return F.struct(*[(F.floor(F.col(f"{prefix}{axis}") / edge) + by).alias(axis) for axis, by in zip("xyz", shift)])


def nearest_place(points: DataFrame, places: DataFrame, first_edge_m: float = 500.0) -> DataFrame:
    """``latitude, longitude, place_id, distance_m``: the nearest place of each distinct point.

    ``points`` has ``latitude`` and ``longitude`` in degrees, ``places`` also ``place_id``; of places at the same
    coordinates the smallest id counts.  Points without both coordinates are left out, and without places
    there are no rows.  ``first_edge_m`` should be near the usual distance: it sets the work, not the result.
    """
    def located(rows: DataFrame) -> DataFrame:
        return rows.where("not isnan(latitude) and not isnan(longitude)")  # NULL is dropped as well

    left = stored(_in_space(located(points).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).distinct(), ""),
                  "points")
    sites = located(places).groupBy(F.col("latitude").alias("at_lat"), F.col("longitude").alias("at_lon")).agg(
        F.min("place_id").alias("place_id"))
    sites = stored(_in_space(sites, "at_"), "places")
    straight = F.sqrt(sum(F.pow(F.col(axis) - F.col(f"at_{axis}"), 2) for axis in "xyz"))
    around = list(itertools.product((-1, 0, 1), repeat=3))
    found, edge = None, first_edge_m
    while not sites.isEmpty() and not left.isEmpty():
        entered = sites.withColumn("cube", F.explode(F.array(*[_cube("at_", edge, by) for by in around])))
        best = F.min(F.struct(straight.alias("straight"), "place_id", "at_lat", "at_lon")).alias("best")
        near = stored(left.withColumn("cube", _cube("", edge)).join(entered, "cube").groupBy("lat", "lon").agg(best)
                      .where(F.col("best.straight") <= edge).select("lat", "lon", "best.*"), "nearest")
        found = near if found is None else found.unionByName(near)
        if edge > 2 * EARTH_RADIUS_M:  # every place was within reach
            break
        left, edge = stored(left.join(near, ["lat", "lon"], "left_anti"), "points"), edge * _GROWTH
    if found is None:
        found = left.join(sites, F.lit(False)).withColumn("straight", F.lit(0.0))
    return found.select(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "place_id",
                        great_circle_m(F.col("lat"), F.col("lon"), F.col("at_lat"), F.col("at_lon")).alias("distance_m"))
