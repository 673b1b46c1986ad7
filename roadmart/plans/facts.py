"""Fact builders: camera violations, congestion readings and crash reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.temporal import date_key, hour_key, parse_date, parse_timestamp, record_key
from roadmart.operators.lookup import contains_lookup
from roadmart.operators.quality import conform_to_contract
from roadmart.operators.relational import asc_nulls_last, drop_sentinel, keep_one_per_key, tag_and_pad, union_distinct
from roadmart.schemas import CRASHES, F_CONGESTION, F_CRASH, F_VIOLATION


def violation_fact(redlight: DataFrame, speed: DataFrame) -> DataFrame:
    """Both daily camera feeds, tagged by type, deduplicated on the raw tuple, with a date key.

    Two different counts for one camera-day both stay (they are not summed); NULL
    camera ids stay; unreadable dates give a NULL key.
    """
    cols = ["camera_id", "violation_date_mmddyyyy", "violation_type", "violations"]
    red = tag_and_pad(redlight, {"violation_type": "redlight"}).select(*cols)
    spd = tag_and_pad(speed, {"violation_type": "speed"}).select(*cols)
    tuples = union_distinct(red, spd)
    return tuples.select(
        "camera_id",
        date_key(parse_date(F.col("violation_date_mmddyyyy"))).alias("violation_date_key"),
        "violation_type",
        "violations",
    ).select(*F_VIOLATION.columns)


def congestion_rows(segment: Column, ts: Column, speed: Column, bus: Column, messages: Column) -> list[Column]:
    """The congestion fact's columns, shared by the batch history and the live feed."""
    rid, stamp = record_key(segment, ts)
    return [
        rid.alias("record_id"),
        segment.cast("bigint").alias("segment_id"),
        ts.alias("timestamp"),
        stamp.alias("gmtts_str"),
        speed.cast("int").alias("speed"),
        bus.cast("int").alias("bus_count"),
        messages.cast("int").alias("message_count"),
        date_key(ts).alias("date_key"),
        hour_key(ts).alias("hour_key"),
    ]


def congestion_fact(history: DataFrame, drop_missing: bool = True) -> DataFrame:
    """One row per reading with a speed (above -1): record id, local time and its keys.

    The record id carries the time shifted by five hours; the date and hour keys
    use the unshifted local time.  Repeated readings stay.
    """
    rows = drop_sentinel(history, "speed", -1) if drop_missing else history
    # The time is parsed once, in its own projection; every key is derived from that column.
    parsed = rows.select("segment_id", parse_timestamp(F.col("time")).alias("_ts"), "speed", "bus_count",
                         "message_count")
    return parsed.select(*congestion_rows(F.col("segment_id"), F.col("_ts"), F.col("speed"), F.col("bus_count"),
                                          F.col("message_count")))


def dedup_congestion(fact: DataFrame) -> DataFrame:
    """One row per record id: the earliest reading, then lowest speed, counts and segment."""
    order = asc_nulls_last("timestamp", "speed", "bus_count", "message_count", "segment_id")
    return keep_one_per_key(fact.where(F.col("record_id").isNotNull()), ["record_id"], order).select(
        *F_CONGESTION.columns)


def crash_source(crashes: DataFrame) -> DataFrame:
    """The crash extract bound by name to its 29 declared columns."""
    return conform_to_contract(crashes, CRASHES, by_name=True)


def crash_fact(crashes: DataFrame, d_street: DataFrame) -> DataFrame:
    """One row per crash: time keys and the street whose full name contains the crash's street name.

    Only distinct upper-cased names are matched; each name keeps its lowest
    street key, which is then joined back, so the wide crash rows never fan out.
    Among a crash's rows the lowest street key wins, then the other columns.
    """
    src = crash_source(crashes).withColumn("_ts", parse_timestamp(F.col("crash_date")))
    ts = F.col("_ts")
    shaped = src.select(
        "crash_record_id",
        F.col("rd_no").alias("report_number"),
        ts.alias("crash_timestamp"),
        date_key(ts).alias("crash_date_key"),
        hour_key(ts).alias("crash_hour_key"),
        *[c for c in CRASHES.names if c not in ("crash_record_id", "rd_no", "crash_date")],
    )
    matched = contains_lookup(shaped, d_street, F.upper("street_name"), "full_street_name", "street_key")
    rest = [c for c in F_CRASH.columns if c not in ("crash_record_id", "street_key")]
    order = asc_nulls_last("street_key", *rest)
    return keep_one_per_key(matched, ["crash_record_id"], order).select(*F_CRASH.columns)
