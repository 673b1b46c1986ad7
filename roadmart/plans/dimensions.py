"""Dimension builders: streets, cameras, road segments, calendar days and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.functions.temporal import calendar_attributes, date_spine, integer_spine
from roadmart.functions.text import compose_name, default_blank, house_number, standard_address_map, street_part
from roadmart.operators.lookup import prefix_lookup, ranked_lookup
from roadmart.operators.relational import (
    asc_nulls_first, asc_nulls_last, bounded_broadcast, drop_null_keys, keep_one_per_key, surrogate_key,
    tag_and_pad, union_distinct,
)
from roadmart.schemas import D_CAMERA, D_DATE, D_HOUR, D_SEGMENT, D_STREET

# Suffix given to streets whose suffix is blank.
DEFAULT_SUFFIX = "ST"
# Calendar range of the date dimension, and the dimensions' sizes by construction.
FIRST_DAY, LAST_DAY = "2000-01-01", "2099-12-31"
DATE_ROWS = 36525
HOUR_ROWS = 24


def street_dimension(streets: DataFrame) -> DataFrame:
    """One row per street row, numbered 1..n.

    Keys follow the raw street, suffix, direction, suffix direction and address
    range (NULLs first), so the numbering is stable across runs.  The name parts
    are trimmed, a blank suffix becomes ``ST`` and the full name is rebuilt from
    the parts; nothing is deduplicated or upper-cased.
    """
    order = asc_nulls_first("street", "suffix", "direction", "suffix_direction", "min_address", "max_address")
    keyed = surrogate_key(streets, "street_key", order)
    direction, street = F.trim("direction"), F.trim("street")
    suffix, suffix_direction = default_blank(F.trim("suffix"), DEFAULT_SUFFIX), F.trim("suffix_direction")
    return keyed.select(
        "street_key",
        direction.alias("direction"),
        street.alias("street"),
        suffix.alias("suffix"),
        suffix_direction.alias("suffix_direction"),
        compose_name(direction, street, suffix, suffix_direction).alias("full_street_name"),
        "min_address",
        "max_address",
    ).select(*D_STREET.columns)


def standardized_addresses(redlight: DataFrame, speed: DataFrame) -> DataFrame:
    """Each distinct raw camera address with its standardised form."""
    raw = redlight.select("address").unionByName(speed.select("address"))
    return standard_address_map(raw, "address").select(
        F.col("_raw").alias("raw_address"), F.col("_std").alias("address"))


def camera_staging(redlight: DataFrame, speed: DataFrame, anchored: bool = True) -> DataFrame:
    """Both camera feeds merged into distinct staged rows with standardised, split addresses.

    A camera may have several rows (moved coordinates, spelling variants, both feeds).
    """
    cols = ["camera_id", "type", "red_light_intersection", "address", "latitude", "longitude"]
    red = tag_and_pad(drop_null_keys(redlight, ["camera_id"]), {"type": "redlight"}).select(
        "camera_id", "type", F.col("intersection").alias("red_light_intersection"),
        F.upper("address").alias("address"), "latitude", "longitude")
    spd = tag_and_pad(drop_null_keys(speed, ["camera_id"]), {"type": "speed"},
                      {"red_light_intersection": "string"}).select(
        "camera_id", "type", "red_light_intersection", F.upper("address").alias("address"), "latitude", "longitude")
    merged = union_distinct(red.select(*cols), spd.select(*cols))
    mapping = standard_address_map(merged, "address", anchored)
    staged = merged.join(bounded_broadcast(mapping), merged["address"] == mapping["_raw"], "left").select(
        "camera_id", "type", "red_light_intersection", F.col("_std").alias("address"), "latitude", "longitude")
    return staged.select(
        "camera_id", "type", "red_light_intersection", "address",
        F.split("address", " ", -1).alias("addr_toks"),
        house_number(F.col("address")).alias("addr_no"),
        street_part(F.col("address")).alias("street_name"),
        "latitude", "longitude",
    )


def camera_dimension(staged: DataFrame, d_street: DataFrame) -> DataFrame:
    """One row per camera, with the street whose full name starts with the address's street part.

    Among a camera's staged rows and their matches the lowest street key wins (no
    street last), then type, intersection, address and coordinates.
    """
    matched = prefix_lookup(staged, d_street, F.col("street_name"), "full_street_name", "street_key", pick="min")
    order = asc_nulls_last("street_key", "type", "red_light_intersection", "address", "latitude", "longitude")
    return keep_one_per_key(matched, ["camera_id"], order).select(*D_CAMERA.columns)


def segment_tuples(history: DataFrame) -> DataFrame:
    """Distinct segment attribute tuples over all readings (map-side combined before the shuffle)."""
    return history.select(
        "segment_id",
        F.upper("street_heading").alias("street_heading"),
        F.upper("street").alias("street"),
        "direction",
        F.upper("from_street").alias("from_street"),
        F.upper("to_street").alias("to_street"),
        "length", "start_latitude", "start_longitude", "end_latitude", "end_longitude",
    ).distinct()


def segment_dimension(history: DataFrame, d_street: DataFrame) -> DataFrame:
    """Road segments with their street; segments whose heading and street match no street are dropped.

    Each (heading, street) pair takes its street with the lowest suffix (NULL
    first), then the lowest key; each segment then keeps its first tuple.
    """
    streets = d_street.select(
        F.col("direction").alias("street_heading"), "street", "suffix", "street_key",
        F.col("full_street_name").alias("street_name"))
    first_street = ranked_lookup(
        segment_tuples(history), streets, ["street_heading", "street"], asc_nulls_first("suffix", "street_key"))
    rest = [c for c in D_SEGMENT.columns if c not in ("segment_id", "street_key")]
    order = asc_nulls_first("suffix") + asc_nulls_last("street_key", *rest)
    return keep_one_per_key(first_street, ["segment_id"], order).select(*D_SEGMENT.columns)


def date_dimension(spark: SparkSession, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """One row per calendar day with names, weekday numberings, ISO week and flags."""
    days = date_spine(spark, start, end, "day")
    return days.select(*calendar_attributes(F.col("day"))).select(
        *[F.col(f.name).cast(f.dataType) for f in D_DATE.schema.fields])


def hour_dimension(spark: SparkSession) -> DataFrame:
    """24 rows: the 12-hour clock, AM/PM and day (06-17) or night."""
    h = F.col("hour_key")
    return integer_spine(spark, 0, 23, "hour_key").select(
        "hour_key",
        F.when(h == 0, 12).when(h <= 12, h).otherwise(h - 12).cast("int").alias("meridiem_hour"),
        F.when(h < 12, "AM").otherwise("PM").alias("meridiem_suffix"),
        F.when(h.between(6, 17), "day").otherwise("night").alias("day_night"),
    ).select(*D_HOUR.columns)
