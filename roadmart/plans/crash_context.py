"""What was around each crash: the nearest enforcement camera, and traffic just before and after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.operators.nearest import nearest_place
from roadmart.session import stored

_HOUR = 3600


def _located(rows: DataFrame) -> DataFrame:
    return rows.where("latitude <> 0 and longitude <> 0")


def crash_nearest_camera(f_crash: DataFrame, d_camera: DataFrame) -> DataFrame:
    """The camera nearest to each crash and its distance in metres, however far it is.

    Crashes and cameras without usable coordinates (NULL or 0) are left out.
    """
    crashes = stored(_located(f_crash).select("crash_record_id", "latitude", "longitude"), "crash-places")
    cameras = _located(d_camera).select("latitude", "longitude", F.col("camera_id").alias("place_id"))
    return crashes.join(nearest_place(crashes, cameras), ["latitude", "longitude"]).select(
        "crash_record_id", F.col("place_id").alias("camera_id"), "distance_m")


def _second(ts: Column) -> Column:
    """Seconds of a zone-less time since 1970, untouched by the session's time zone."""
    return F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * _HOUR + F.minute(ts) * 60 + F.second(ts)


def crash_speed_impact(f_crash: DataFrame, f_congestion: DataFrame, d_segment: DataFrame) -> DataFrame:
    """Readings and mean speed on a crash's street in the hour before and the hour after it.

    Readings are first summed by street and second.  Crashes then meet them by street and clock
    hour, so a busy street is spread over as many keys as it has hours.
    """
    crashes = f_crash.where("street_key is not null and crash_timestamp is not null").select(
        "crash_record_id", "street_key", _second(F.col("crash_timestamp")).alias("crashed"))
    hour = F.floor(F.col("crashed") / _HOUR)
    crashes = crashes.withColumn("hour", F.explode(F.array(hour - 1, hour, hour + 1)))
    streets = d_segment.where("street_key is not null").select("segment_id", "street_key")
    readings = (f_congestion.select("segment_id", "speed", _second(F.col("timestamp")).alias("read"))
                .join(streets, "segment_id").groupBy("street_key", "read")
                .agg(F.count(F.lit(1)).alias("readings"), F.sum("speed").alias("speeds"))
                .withColumn("hour", F.floor(F.col("read") / _HOUR)))
    since = F.col("read") - F.col("crashed")
    met = crashes.join(readings, ["street_key", "hour"]).where((since >= -_HOUR) & (since < _HOUR))

    def total(column: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(column)))

    sums = met.groupBy("crash_record_id", "street_key").agg(
        *[total(column, when).alias(f"{column}_{name}")
          for name, when in (("before", since < 0), ("after", since >= 0)) for column in ("readings", "speeds")])
    return sums.select("crash_record_id", "street_key", *[c for name in ("before", "after") for c in (
        F.coalesce(f"readings_{name}", F.lit(0)).cast("bigint").alias(f"readings_{name}"),
        (F.col(f"speeds_{name}") / F.col(f"readings_{name}")).alias(f"speed_{name}"))])
