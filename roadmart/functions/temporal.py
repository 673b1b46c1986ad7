"""Time expressions: lenient parsing, integer date and hour keys, record ids, calendars.

All times are zone-less local times (``timestamp_ntz``).  Parsing and key
derivation never pass through the session time zone, so results do not depend
on where the job runs.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text layouts of the sources.
MDY_DATE = "MM/dd/yyyy"                       # camera violation days
MDY_TIME_12H = "MM/dd/yyyy hh:mm:ss a"        # congestion history and crash reports
FEED_TIME = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"    # live feed update times

# The congestion record id carries the local time shifted by this many hours.
RECORD_SHIFT_HOURS = 5


def parse_date(col: Column, fmt: str = MDY_DATE) -> Column:
    """Text to date; NULL when the text is not a valid date in ``fmt``."""
    return F.try_to_date(col, fmt)


def parse_timestamp(col: Column, fmt: str = MDY_TIME_12H) -> Column:
    """Text to a zone-less timestamp; NULL when unreadable.

    ``try_to_timestamp`` validates the text, and ``to_timestamp_ntz`` then reads
    the same text without any time-zone conversion.
    """
    valid = F.try_to_timestamp(col, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(col, F.lit(fmt)))


def date_key(col: Column) -> Column:
    """``yyyyMMdd`` as an int: year*10000 + month*100 + day."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def hour_key(col: Column) -> Column:
    """Hour of the day, 0-23."""
    return F.hour(col).cast("int")


def shift_hours(col: Column, hours: int = RECORD_SHIFT_HOURS) -> Column:
    """Add a fixed number of hours to a zone-less timestamp."""
    return col + F.make_dt_interval(F.lit(0), F.lit(hours))


def convert_zone(col: Column, source_zone: str, target_zone: str = "UTC") -> Column:
    """True conversion of a zone-less local time between two named zones."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), col)


def minute_stamp(col: Column) -> Column:
    """``yyyyMMddHHmm`` text built from the timestamp's fields (no zone involved); NULL for NULL."""
    text = F.format_string(
        "%04d%02d%02d%02d%02d", F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col)
    )
    return F.when(col.isNotNull(), text)


def record_key(entity: Column, ts: Column, width: int = 4, hours: int = RECORD_SHIFT_HOURS) -> tuple[Column, Column]:
    """The congestion record id and its time part.

    Returns ``(record_id, stamp)``: ``stamp`` is the shifted time as
    ``yyyyMMddHHmm``; ``record_id`` is the zero-padded entity id, ``-`` and the
    stamp, NULL when either the id or the time is NULL.
    """
    stamp = minute_stamp(shift_hours(ts, hours))
    padded = F.when(entity.isNotNull(), F.format_string(f"%0{width}d", entity))
    return F.concat(padded, F.lit("-"), stamp), stamp


def date_spine(spark: SparkSession, start: str, end: str, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` (ISO dates), both included."""
    days = (datetime.date.fromisoformat(end) - datetime.date.fromisoformat(start)).days
    return spark.range(0, days + 1).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias(name))


def integer_spine(spark: SparkSession, lo: int, hi: int, name: str = "value") -> DataFrame:
    """One row per integer from ``lo`` to ``hi``, both included."""
    return spark.range(lo, hi + 1).select(F.col("id").cast("int").alias(name))


# Full English month and weekday names, in calendar order (January first; Sunday first).
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def yes_no(condition: Column) -> Column:
    """'Y' when the condition holds, otherwise 'N'."""
    return F.when(condition, F.lit("Y")).otherwise(F.lit("N"))


def calendar_attributes(col: Column) -> list[Column]:
    """The date dimension's columns for a date column, in dimension order."""
    sun_first = F.dayofweek(col)                 # Sunday = 1 ... Saturday = 7
    mon_first = F.weekday(col) + 1               # Monday = 1 ... Sunday = 7
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    days = F.array(*[F.lit(d) for d in DAY_NAMES])
    return [
        date_key(col).alias("date_key"),
        col.alias("date_alternate_key"),
        F.year(col).alias("calendar_year"),
        F.element_at(months, F.month(col)).alias("calendar_month"),
        F.month(col).alias("month_of_year"),
        F.element_at(days, sun_first).alias("calendar_day"),
        sun_first.alias("day_of_week_sun"),
        mon_first.cast("int").alias("day_of_week_mon"),
        yes_no(mon_first <= 5).alias("is_week_day"),
        F.dayofmonth(col).alias("day_of_month"),
        yes_no(col == F.last_day(col)).alias("is_last_day_of_month"),
        F.dayofyear(col).alias("day_of_year"),
        F.weekofyear(col).alias("week_of_year_iso"),
        F.quarter(col).alias("quarter_of_year"),
    ]
