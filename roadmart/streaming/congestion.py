"""Live congestion messages mapped to congestion-fact rows, and their rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.messages import decode_feed
from roadmart.functions.temporal import FEED_TIME, parse_timestamp
from roadmart.plans.facts import congestion_rows
from roadmart.schemas import F_CONGESTION

POSITION = ["partition", "offset"]


def live_rows(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message decoded into congestion columns, with its position, text, a corrupt flag and the columns to ``keep``.

    Fields are read as text and cast leniently: a segment id or speed that is not
    an integer and an unreadable update time become NULL.  No speed filter is
    applied (-1 stays) and the bus and message counts are NULL.  Works on batch
    and streaming DataFrames alike.
    """
    decoded = decode_feed(messages, keep=("partition", "offset", "value", *keep)).withColumn(
        "_ts", parse_timestamp(F.col("_last_updt"), FEED_TIME))
    none = F.lit(None).cast("int")
    rows = congestion_rows(F.col("segmentid").try_cast("bigint"), F.col("_ts"), F.col("_traffic").try_cast("int"),
                           none, none)
    return decoded.select(*POSITION, *keep, F.col("value").cast("string").alias("value"), "is_corrupt", *rows)


def live_congestion_fact(messages: DataFrame) -> DataFrame:
    """One congestion row per message that is one JSON object (rejects excluded)."""
    return live_rows(messages).where(~F.col("is_corrupt")).select(*F_CONGESTION.columns)


def congestion_rejects(rows: DataFrame) -> DataFrame:
    """Messages that cannot become a loadable congestion row: not one JSON object, or no record id."""
    return rows.where(F.col("is_corrupt") | F.col("record_id").isNull()).select(*POSITION, "value")


def first_in_topic(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the one from the message with the lowest (partition, offset)."""
    from roadmart.operators.relational import asc_nulls_last, keep_one_per_key

    return keep_one_per_key(rows, key, asc_nulls_last(*POSITION))
