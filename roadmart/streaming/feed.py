"""The congestion feed producer's data work, as Spark jobs.

The feed is polled as a sequence of overlapping snapshots.  A reading (segment
and update time) stays in later snapshots until the segment updates, so the
producer keeps only readings it has not published yet, using the data's own
event time as its cursor: a reading is published at the first poll that
contains it unless it is more than the lateness allowance older than the
newest reading seen in earlier polls.

``incremental_readings`` computes the published readings for a whole history of
polls at once (the only single-task step is a running maximum over one row per
poll).  ``roadmart.streaming.producer`` runs the same rule continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.temporal import FEED_TIME, parse_timestamp
from roadmart.operators.relational import asc_nulls_last, keep_one_per_key, top_n_per_group
from roadmart.operators.sequence import epoch_micros
from roadmart.schemas import FEED_FIELDS

LATENESS_SECONDS = 3600


def update_time() -> F.Column:
    """The feed's update time, read as a zone-less timestamp (NULL if unreadable)."""
    return parse_timestamp(F.col("_last_updt"), FEED_TIME)


def records_after_cursor(polls: DataFrame, cursor: str | None) -> DataFrame:
    """Snapshot rows strictly newer than ``cursor`` (all rows when there is none)."""
    if cursor is None:
        return polls
    return polls.where(update_time() > F.lit(cursor).cast("timestamp_ntz"))


def latest_per_poll(polls: DataFrame, n: int = 10_000) -> DataFrame:
    """The newest ``n`` rows of each poll: update time descending, then segment id as an integer."""
    order = [update_time().desc_nulls_last(), F.col("segmentid").try_cast("bigint").asc_nulls_last()]
    order += asc_nulls_last(*FEED_FIELDS)
    return top_n_per_group(polls, ["poll_id"], order, n).withColumn("rank", F.col("rank").cast("int"))


def poll_cursors(rows: DataFrame) -> DataFrame:
    """``poll_id, cursor``: the newest ``last_updt`` of all polls before each one, NULL for the first."""
    newest = rows.groupBy("poll_id").agg(F.max("last_updt").alias("_newest"))
    earlier = Window.orderBy("poll_id").rowsBetween(Window.unboundedPreceding, -1)
    return newest.select("poll_id", F.max("_newest").over(earlier).alias("cursor"))


def in_time(lateness_seconds: int = LATENESS_SECONDS) -> F.Column:
    """Whether ``last_updt`` is at most the allowance older than ``cursor``."""
    allowance = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_seconds))
    return F.col("cursor").isNull() | (F.col("last_updt") >= F.col("cursor") - allowance)


def incremental_readings(polls: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Readings as first published: ``segmentid, last_updt, first_poll_id`` plus the feed fields."""
    rows = polls.withColumn("last_updt", update_time()).where(F.col("last_updt").isNotNull())
    first = rows.groupBy("segmentid", "last_updt").agg(F.min("poll_id").alias("first_poll_id"))
    cursors = poll_cursors(rows).withColumnRenamed("poll_id", "first_poll_id")
    kept = first.join(cursors, "first_poll_id").where(in_time(lateness_seconds))
    fields = rows.select(F.col("poll_id").alias("first_poll_id"), "segmentid", "last_updt", *FEED_FIELDS[1:])
    candidates = kept.select("first_poll_id", "segmentid", "last_updt").join(
        fields, ["first_poll_id", "segmentid", "last_updt"])
    # A poll normally holds one row per reading; if it holds several, the first by
    # field values (NULLs last) is the one published.
    chosen = keep_one_per_key(candidates, ["segmentid", "last_updt"], asc_nulls_last(*FEED_FIELDS[1:]))
    return chosen.select("segmentid", "last_updt", "first_poll_id", *FEED_FIELDS[1:])


def segment_freshness(polls: DataFrame) -> DataFrame:
    """Per segment: polls containing it, its newest update time and how stale that is at the last poll."""
    last_poll = polls.agg(F.max("polled_at")).scalar()
    per_segment = polls.groupBy("segmentid").agg(
        F.count_distinct("poll_id").alias("polls"), F.max(update_time()).alias("last_updt"))
    micros = epoch_micros(last_poll) - epoch_micros(F.col("last_updt"))
    return per_segment.select(
        "segmentid", "polls", "last_updt", F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("staleness_seconds"))
