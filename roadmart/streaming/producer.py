"""The feed producer as a stream: polls in, one message for each new reading out.

A poller lands every snapshot with its cursor, the newest update time of the snapshots before it.
The stream drops readings that are too old for their cursor and remembers, for each segment, the
update times that it has published within the allowance.  Both progress and memory lie in the
stream's checkpoint, and the topic is written through Spark's transactional file sink, so a
stopped producer goes on where it left off and publishes nothing twice.  Which snapshots share a
micro-batch makes no difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadmart.functions.messages import encode_json, json_record
from roadmart.functions.temporal import FEED_TIME, parse_timestamp
from roadmart.operators.relational import bounded_broadcast
from roadmart.schemas import FEED_FIELDS, FEED_POLLS, struct
from roadmart.sources.topics import file_stream
from roadmart.streaming.feed import LATENESS_SECONDS, in_time, poll_cursors, update_time

SNAPSHOTS = struct("poll_id bigint, last_updt timestamp_ntz, cursor timestamp_ntz, "
                   + ", ".join(f"{name} string" for name in FEED_FIELDS))
#: A published message: an unkeyed value, with the poll that published it as its header.
PUBLISHED = struct("key binary, value binary, poll_id bigint")


def land_snapshots(polls: DataFrame, folder: str) -> None:
    """Append polls to the landed snapshots, each row with the cursor of its poll.

    Give polls in the order of their ids; their cursors continue from what is landed already.
    Rows without a readable update time have no place in the feed's order and are left out.
    """
    spark = polls.sparkSession
    rows = polls.select(*FEED_POLLS.names).withColumn("last_updt", update_time()).where(F.col("last_updt").isNotNull())
    landed = read_landed(spark, folder).agg(F.max("last_updt")).first()[0]
    cursors = poll_cursors(rows).withColumn("cursor", F.greatest("cursor", F.lit(landed).cast("timestamp_ntz")))
    # A file holds all new rows of its segments, so the order in which files are read doesn't matter.
    (rows.join(bounded_broadcast(cursors), "poll_id").select(*SNAPSHOTS.names).repartition("segmentid")
     .write.mode("append").parquet(folder))


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshots landed so far; none if the folder doesn't exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], SNAPSHOTS)
    return spark.read.schema(SNAPSHOTS).parquet(folder)


def new_readings(snapshots: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Each reading of a stream of snapshots once, from the first poll that holds it in time.

    If that poll holds several rows of the reading, the first by field values (NULL last) counts.
    """
    fields = [name for name in FEED_FIELDS if name != "segmentid"]
    allowance = pd.Timedelta(seconds=lateness_seconds)

    def unpublished(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values(["poll_id", *fields], na_position="last")
        published = pd.to_datetime(list(state.get[0]) if state.exists else [], unit="us")
        new = rows.drop_duplicates("last_updt")
        new = new[~new["last_updt"].isin(published)]
        times = pd.DatetimeIndex([*published, *new["last_updt"]])
        # What is older than the allowance can't pass the cursor any more and need not be remembered.
        if pd.notna(newest := rows["cursor"].max()):
            times = times[times >= newest - allowance]
        state.update((times.as_unit("us").asi8.tolist(),))
        yield new[SNAPSHOTS.names]

    return snapshots.where(in_time(lateness_seconds)).groupBy("segmentid").applyInPandasWithState(
        unpublished, SNAPSHOTS, "published array<long>", "append", GroupStateTimeout.NoTimeout)


def publish(spark: SparkSession, snapshots: str, topic: str, checkpoint: str, max_files_per_trigger: int | None = None,
            lateness_seconds: int = LATENESS_SECONDS, bus: dict[str, str] | None = None) -> StreamingQuery:
    """Publish every new reading of the landed snapshots, then stop.

    A message is one JSON object of the feed's fields, without those that are NULL.  ``topic`` is a folder
    of messages or, with the options of a message bus in ``bus``, a topic on it.  A bus may get the messages
    of an interrupted micro-batch again; the folder never does.
    """
    stream = file_stream(spark, snapshots, SNAPSHOTS, max_files_per_trigger=max_files_per_trigger)
    messages = new_readings(stream, lateness_seconds).select(
        F.lit(None).cast("binary").alias("key"), encode_json(*FEED_FIELDS).cast("binary").alias("value"), "poll_id")
    if bus:
        writer = messages.select("key", "value").writeStream.format("kafka").options(**bus).option("topic", topic)
    else:
        writer = messages.writeStream.format("parquet").option("path", topic)
    return writer.option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()


def published_readings(spark: SparkSession, topic: str) -> DataFrame:
    """The messages of a topic folder as text, with the reading and the poll that each is about."""
    record = json_record(F.col("value"))
    messages = spark.read.schema(PUBLISHED).parquet(topic).select("poll_id", F.col("value").cast("string").alias("value"))
    return messages.select(record.alias("record"), "*").select(
        "record.segmentid", parse_timestamp(F.col("record._last_updt"), FEED_TIME).alias("last_updt"), "poll_id", "value")


def published_stream(spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The messages of a topic folder as a stream in a bus's envelope; the poll stands for the offset."""
    return file_stream(spark, topic, PUBLISHED, max_files_per_trigger=max_files_per_trigger).select(
        "key", "value", F.lit(0).alias("partition"), F.col("poll_id").alias("offset"),
        F.lit(None).cast("timestamp_ntz").alias("timestamp"))
