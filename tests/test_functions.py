"""Column functions on small hand-built rows, including awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadmart.functions.messages import decode_feed
from roadmart.functions.temporal import FEED_TIME, parse_date, parse_timestamp, record_key
from roadmart.functions.text import (
    default_blank, house_number, standardize_address, street_part, with_standard_address, zero_pad,
)
from roadmart.plans.dimensions import date_dimension, hour_dimension
from roadmart.plans.facts import congestion_fact

# Camera addresses made up for the test: one per rewrite rule, plus anchoring cases.
ADDRESSES = [
    ("100 n Pulaski Avenue", "100 N PULASKI RD", "100 N PULASKI RD"),
    ("100 N PULASKI", "100 N PULASKI RD", "100 N PULASKI RD"),
    ("200 S LAKESHORE DRIVE", "200 S LAKE SHORE DR", "200 S LAKE SHORE DR"),
    ("300 N LASALLE STREE", "300 N LA SALLE ST", "300 N LA SALLE ST"),
    ("400 E UPPER WACKER DR", "400 E WACKER DR", "400 E WACKER DR"),
    ("400 E UPPER WACKER DRIVE", "400 E UPPER WACKER DR", "400 E UPPER WACKER DR"),
    ("500 W IRVING PK", "500 W IRVING PARK", "500 W IRVING PARK"),
    ("600 S DR MARTIN L KING", "600 S DR MARTIN LUTHER KING", "600 S DR MARTIN LUTHER KING"),
    ("600 S DR MARTIN LUTHER KING", "600 S DR MARTIN LUTHER KING", "600 S DR DR MARTIN LUTHER KING"),
    ("700 N BROADWAY ROAD", "700 N BROADWAY RD", "700 N BRDWAY RD"),
    ("800 W MARTIN LUTHER KING", "800 W DR MARTIN LUTHER KING", "800 W DR MARTIN LUTHER KING"),
    ("900 S PARKWAY PARKWA", "900 S PARKWAY PKWY", "900 S PKWYY PKWY"),
    (None, None, None),
]


def test_address_rules_first_match_and_anchoring(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ADDRESSES], "a string")
    got = df.select(standardize_address(F.col("a")).alias("s"),
                    standardize_address(F.col("a"), anchored=False).alias("loose")).collect()
    assert [(r.s, r.loose) for r in got] == [(s, loose) for _, s, loose in ADDRESSES]
    staged = with_standard_address(df, "a", "s").collect()
    assert [r.s for r in staged] == [s for _, s, _ in ADDRESSES]


def test_split_tokens(spark):
    rows = [("12  N X ",), ("ABC",), ("7 W OAK ST",), ("X7 W",), (None,)]
    df = spark.createDataFrame(rows, "a string")
    got = df.select(F.split("a", " ", -1).alias("t"), house_number(F.col("a")).alias("n"),
                    street_part(F.col("a")).alias("s")).collect()
    assert got[0].t == ["12", "", "N", "X", ""] and got[0].n == 12 and got[0].s == " N X "
    assert got[1].n is None and got[1].s == ""
    assert got[2].n == 7 and got[2].s == "W OAK ST"
    assert got[3].n is None and got[3].s == "W"
    assert got[4].t is None and got[4].n is None and got[4].s is None


def test_blank_default_and_padding(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("AVE",)], "s string")
    assert [r[0] for r in df.select(default_blank(F.col("s"), "ST")).collect()] == ["ST", " ", None, "AVE"]
    nums = spark.createDataFrame([(7,), (12345,), (None,), (-7,)], "n bigint")
    assert [r[0] for r in nums.select(zero_pad(F.col("n"))).collect()] == ["0007", "12345", None, "-007"]


def test_congestion_keys(spark):
    rows = [
        ("01/15/2024 12:05:30 AM", 7, 20), ("01/15/2024 12:05:30 PM", 7, 0),
        ("12/31/2023 08:10:00 PM", 12345, 31), ("junk", 7, 20), ("01/15/2024 01:00:00 AM", 7, -1),
        ("01/15/2024 01:00:00 AM", 7, None), ("02/30/2024 01:00:00 AM", 8, 5), ("01/15/2024 01:30:00 pm", None, 9),
    ]
    hist = spark.createDataFrame(rows, "time string, segment_id bigint, speed int").withColumns(
        {"bus_count": F.lit(None).cast("int"), "message_count": F.lit(1)})
    got = [(r.record_id, r.date_key, r.hour_key, r.speed) for r in congestion_fact(hist).collect()]
    assert got == [
        ("0007-202401150505", 20240115, 0, 20),
        ("0007-202401151705", 20240115, 12, 0),
        ("12345-202401010110", 20231231, 20, 31),
        (None, None, None, 20),
        (None, None, None, 5),
        (None, 20240115, 13, 9),
    ]


def test_feed_times_and_dates(spark):
    df = spark.createDataFrame([("2024-12-30 10:20:44.0", "07/01/2014"), ("2024-12-30 10:20:44", "13/45/2019"),
                                ("2024-12-30T10:20:44", "2019-03-04"), (None, None)], "t string, d string")
    got = df.select(parse_timestamp(F.col("t"), FEED_TIME).alias("t"), parse_date(F.col("d")).alias("d")).collect()
    assert got[0].t == dt.datetime(2024, 12, 30, 10, 20, 44) and got[0].d == dt.date(2014, 7, 1)
    assert got[1].t == dt.datetime(2024, 12, 30, 10, 20, 44) and got[1].d is None
    assert got[2].t is None and got[2].d is None
    assert got[3].t is None and got[3].d is None


def test_record_key_needs_id_and_time(spark):
    df = spark.createDataFrame([(None, dt.datetime(2024, 1, 1)), (5, None)], "i bigint, t timestamp_ntz")
    rid, stamp = record_key(F.col("i"), F.col("t"))
    got = df.select(rid.alias("r"), stamp.alias("s")).collect()
    assert got[0].r is None and got[0].s == "202401010500"
    assert got[1].r is None and got[1].s is None


def test_date_dimension_edges(spark):
    d = date_dimension(spark)
    assert d.count() == 36525
    rows = {r.date_key: r for r in d.where(F.col("date_key").isin(20000101, 20000229, 20991231)).collect()}
    first = rows[20000101]
    assert (first.calendar_day, first.day_of_week_sun, first.day_of_week_mon, first.is_week_day,
            first.week_of_year_iso, first.calendar_month, first.quarter_of_year) == (
        "Saturday", 7, 6, "N", 52, "January", 1)
    assert rows[20000229].is_last_day_of_month == "Y" and rows[20000229].day_of_year == 60
    assert rows[20991231].week_of_year_iso == 53


def test_hour_dimension(spark):
    rows = {r.hour_key: r for r in hour_dimension(spark).collect()}
    assert [(h, rows[h].meridiem_hour, rows[h].meridiem_suffix, rows[h].day_night) for h in (0, 5, 6, 12, 17, 18, 23)] == [
        (0, 12, "AM", "night"), (5, 5, "AM", "night"), (6, 6, "AM", "day"), (12, 12, "PM", "day"),
        (17, 5, "PM", "day"), (18, 6, "PM", "night"), (23, 11, "PM", "night")]


@pytest.mark.parametrize("value, corrupt", [
    (b'{"segmentid": "1", "_traffic": 16}', False),
    (b'{"segmentid": "1010", "stre', True),   # truncated, made up for the test
    (b"", True),
    (b"ping", True),
    (b"[]", True),
    (b"123", True),
    (b'{"segmentid": "1"} trailing', True),
    (b'{"segmentid": "1"} {"segmentid": "2"}', True),
    (b'{"segmentid": "1"}, {"segmentid": "2"}', True),
    (b'{"segmentid": "\xff1"}', True),      # not valid UTF-8, made up for the test
    (None, True),
])
def test_feed_decode_flags_non_objects(spark, value, corrupt):
    df = spark.createDataFrame([(value,)], "value binary")
    row = decode_feed(df).collect()[0]
    assert row.is_corrupt is corrupt
    if not corrupt:
        assert row.segmentid == "1" and row._traffic == "16" and row.street is None


def test_keys_do_not_depend_on_session_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York and 01:30 on 2024-11-03 happens twice there;
    # zone-less times must keep their wall-clock fields whatever the session zone is.
    rows = [("03/10/2024 02:30:00 AM", 7, 10), ("11/03/2024 01:30:00 AM", 7, 10)]
    hist = spark.createDataFrame(rows, "time string, segment_id bigint, speed int").withColumns(
        {"bus_count": F.lit(None).cast("int"), "message_count": F.lit(None).cast("int")})
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [(r.record_id, r.timestamp, r.date_key, r.hour_key) for r in congestion_fact(hist).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [
        ("0007-202403100730", dt.datetime(2024, 3, 10, 2, 30), 20240310, 2),
        ("0007-202411030630", dt.datetime(2024, 11, 3, 1, 30), 20241103, 1),
    ]


def test_feed_message_is_one_strict_json_object(spark):
    """White space around the object is fine; single quotes and NaN are not JSON (made-up messages)."""
    from roadmart.functions.messages import decode_feed

    texts = ['\n {"segmentid": "7"} \r\n', "{'segmentid': '7'}", '{"segmentid": NaN}', '{"segmentid": "7"', ""]
    rows = spark.createDataFrame([(k, bytearray(t.encode())) for k, t in enumerate(texts)], "n int, value binary")
    got = {r.n: (r.segmentid, r.is_corrupt) for r in decode_feed(rows, keep=("n",)).collect()}
    assert got == {0: ("7", False), **{k: (None, True) for k in range(1, 5)}}


def test_json_values_stay_as_written(spark):
    """Made-up messages: numbers and literals keep their text, and text around the one object is an error."""
    good = {
        '{"segmentid":1.50,"street":1e2,"_traffic":-12345678901234567890.123,"_length":true,"_comments":null}':
            ("1.50", "1e2", "-12345678901234567890.123", "true", None),
        ' { "segmentid" : 0 , "street" : "1.50, \\"2\\": 3 ,\\\\" , "_traffic":"a\\u0041","x":[1,{"y":2}]}\n':
            ("0", '1.50, "2": 3 ,\\', "aA", None, None),
        '{"segmentid":"7","street":{"a":1.50,"b":[true,"c"]},"long":"%s"}' % ('ä\\"' * 20000): ("7", '{"a":1.50,"b":[true,"c"]}', None, None, None),
    }
    bad = ['{"segmentid":1}],[{"segmentid":2}', '{"segmentid":1},"end":1}', '{"segmentid":1},{"segmentid":2}', '{"segmentid":01}',
           '{"segmentid":1.}', '{"segmentid":tru}', '{1:2}', '{"segmentid":1}}', '[{"segmentid":1}]', '{"segmentid":"\x01"}', "{'segmentid':1}"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "value string")
    got = {r.value: r for r in decode_feed(rows, keep=("value",)).collect()}
    for text, want in good.items():
        r = got[text]
        assert (r.segmentid, r.street, r._traffic, r._length, r._comments) == want and not r.is_corrupt
    assert all(got[text].is_corrupt and got[text].segmentid is None for text in bad), [t for t in bad if not got[t].is_corrupt]
