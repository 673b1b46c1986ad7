"""Properties: rules against an independent version, partition independence, batch/live agreement."""

import json
import random

from pyspark.sql import functions as F

from roadmart.functions.text import NAME_CORRECTIONS, SUFFIX_ABBREVIATIONS, with_standard_address
from roadmart.plans import facts
from roadmart.plans.dimensions import street_dimension
from roadmart.streaming.congestion import live_congestion_fact
from tests.support import canonical, data_dir

PIECES = ["PULASKI", " AVENUE", "LAKESHORE", " DR", " MARTIN", " LUTHER", " L", " KING", "UPPER", " WACKER",
          "LASALLE", " STREET", "STREE", " AVEN", "U", "E", " PARKWA", "Y", " ROA", "D", " BOUL", "EV", "ARD",
          " DRIV", " PK", "  ", "100 ", "N ", "S ", "%", "_", " Ñ"]


def python_rules(text, rules):
    """The rule semantics written out in plain Python: first applicable rule, ending or every occurrence."""
    if text is None:
        return None
    for rule in rules:
        if rule.kind == "end":
            if text.endswith(rule.find) and not (rule.unless_end and text.endswith(rule.unless_end)):
                return text[: len(text) - len(rule.find)] + rule.replace
        elif rule.find in text:
            return text.replace(rule.find, rule.replace)
    return text


def test_address_rules_match_plain_python(spark):
    rng = random.Random(17)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 6))) for _ in range(3000)] + [None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = {r.a: r.s for r in with_standard_address(df, "a", "s").collect()}
    for t in texts:
        upper = None if t is None else t.upper()
        assert got[t] == python_rules(python_rules(upper, NAME_CORRECTIONS), SUFFIX_ABBREVIATIONS), t


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("odd")
    crashes = spark.read.parquet(f"{root}/crashes.parquet")
    streets = spark.read.parquet(f"{root}/streets.parquet")
    base = canonical(facts.crash_fact(crashes, street_dimension(streets)).collect())
    shuffled = facts.crash_fact(crashes.repartition(7, "street_name"), street_dimension(streets.repartition(3)))
    assert canonical(shuffled.collect()) == base
    hist = spark.read.parquet(f"{root}/traffic_hist.parquet")
    once = canonical(facts.dedup_congestion(facts.congestion_fact(hist)).collect())
    again = canonical(facts.dedup_congestion(facts.congestion_fact(hist.repartition(11))).collect())
    assert once == again


def test_batch_and_live_mappings_agree_on_the_same_readings(spark):
    # Readings made up for the test, sent once as history rows and once as feed messages.
    rows = [(7, "01/15/2024 12:05:30 AM", "2024-01-15 00:05:30.0", 20), (12345, "12/31/2023 08:10:00 PM",
            "2023-12-31 20:10:00", 31), (8, "06/01/2022 01:30:00 PM", "2022-06-01 13:30:00.0", 0)]
    hist = spark.createDataFrame([(s, t, v) for s, t, _, v in rows], "segment_id bigint, time string, speed int") \
        .withColumns({"bus_count": F.lit(None).cast("int"), "message_count": F.lit(None).cast("int")})
    values = [json.dumps({"segmentid": str(s), "_traffic": str(v), "_last_updt": u}).encode() for s, _, u, v in rows]
    messages = spark.createDataFrame([(v, 0, i) for i, v in enumerate(values)], "value binary, partition int, offset bigint")
    assert canonical(facts.congestion_fact(hist).collect()) == canonical(live_congestion_fact(messages).collect())
