"""Streaming loads of the live congestion feed.

All jobs read the topic from its earliest offset, keep their progress in a
checkpoint, and write through replay-safe per-batch folders, so a stopped job
restarts where it left off and a re-run micro-batch adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadmart.functions.messages import decode_envelope
from roadmart.operators.relational import asc_nulls_last, keep_one_per_key
from roadmart.operators.sequence import epoch_micros
from roadmart.schemas import F_CONGESTION, struct
from roadmart.streaming.congestion import congestion_rejects, first_in_topic, live_rows
from roadmart.streaming.sinks import BatchTable, day_of, insert_only

REJECTS = struct("partition int, offset bigint, value string")
READINGS = struct(
    "record_id string, segment_id bigint, timestamp timestamp_ntz, gmtts_str string, speed int, "
    "date_key int, hour_key int"
)
FIRST_COPIES = T.StructType([*READINGS, *struct("partition int, offset bigint")])
WINDOWS = struct(
    "segment_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, readings bigint, valid bigint, "
    "speed_sum bigint, messages bigint, day int"
)
SEGMENT_STATE = struct(
    "segment_id bigint, timestamp timestamp_ntz, speed int, messages bigint, partition int, offset bigint"
)
COPIES = T.StructType([*F_CONGESTION.schema, *struct("partition int, offset bigint, published_at timestamp_ntz")])
LATENESS = "1 hour"


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True, processing_time: str | None = None, name: str | None = None,
          output_mode: str = "append") -> StreamingQuery:
    """Start a ``foreachBatch`` query with a checkpoint; by default it processes what is available and stops."""
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a query to end and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def load_congestion(stream: DataFrame, target: str, quarantine: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Load each new reading of the topic once into the congestion fact, keyed by record id.

    Of several copies the first in topic order counts, unless an earlier batch loaded its record.
    Rejected messages go to ``quarantine``; the fact is partitioned by day key.
    """
    table, rejects = BatchTable(target, F_CONGESTION.schema, day_of()), BatchTable(quarantine, REJECTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = live_rows(batch).persist()
        try:
            rejects.write(congestion_rejects(rows), batch_id)
            first = first_in_topic(rows.where(F.col("record_id").isNotNull()), ["record_id"])
            loaded = table.before(batch.sparkSession, batch_id, table.parts_of(first))
            table.write(insert_only(first, loaded, ["record_id"]), batch_id)
        finally:
            rows.unpersist()

    return start(stream, handle, checkpoint, **trigger)


def load_first_published(stream: DataFrame, target: str, quarantine: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Load a topic of several partitions so that the copy of a record that was published first wins.

    Partitions are read ahead of each other, so that copy may arrive after others.  Each batch therefore
    adds its first copy for every record and partition, and ``read_first_published`` picks the winner among
    them.  The outcome depends neither on how messages are cut into batches nor on messages read again.
    Rejected messages go to ``quarantine``.
    """
    table, rejects = BatchTable(target, COPIES, day_of()), BatchTable(quarantine, REJECTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = batch.withColumn("published_at", F.col("timestamp").cast("timestamp_ntz"))
        rows = live_rows(messages, keep=("published_at",)).persist()
        try:
            rejects.write(congestion_rejects(rows), batch_id)
            table.write(_first_in_partition(rows.where(F.col("record_id").isNotNull())), batch_id)
        finally:
            rows.unpersist()

    return start(stream, handle, checkpoint, **trigger)


def _first_in_partition(copies: DataFrame) -> DataFrame:
    """One copy of each record and partition: the lowest offset, then the earliest reading and the lowest speed."""
    return keep_one_per_key(copies, ["record_id", "partition"], asc_nulls_last("offset", "timestamp", "speed"))


def read_first_published(spark: SparkSession, target: str) -> DataFrame:
    """The loaded congestion fact: of each record the first copies of its partitions, and of these the earliest published."""
    first = _first_in_partition(BatchTable(target, COPIES, day_of()).read(spark))
    return keep_one_per_key(first, ["record_id"], asc_nulls_last("published_at", "partition")).select(*F_CONGESTION.columns)


def load_congestion_jdbc(stream: DataFrame, sink, table: str, quarantine: str, checkpoint: str,
                         **trigger) -> StreamingQuery:
    """Append each new reading of the topic once to a database table keyed by record id.

    ``sink`` is a ``JdbcSink``.  Each micro-batch keeps the first copy of every
    record id in topic order, reads back from the database only the ids already
    stored for the days the batch touches, and appends the rest.  If a batch is
    run again after a partial or complete insert, the ids it already stored are
    skipped, so no id is loaded twice.
    """
    rejects = BatchTable(quarantine, REJECTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = live_rows(batch).persist()
        try:
            rejects.write(congestion_rejects(rows), batch_id)
            first = first_in_topic(rows.where(F.col("record_id").isNotNull()), ["record_id"]).select(
                *F_CONGESTION.columns).persist()
            days = [r[0] for r in first.select("date_key").distinct().collect()]
            if days:
                stored = sink.read_where(spark, table, ["record_id"],
                                         f"date_key IN ({', '.join(str(int(d)) for d in days)})")
                sink.write(insert_only(first, stored, ["record_id"]), table, mode="append")
            first.unpersist()
        finally:
            rows.unpersist()

    return start(stream, handle, checkpoint, **trigger)


def _timed_rows(stream: DataFrame, lateness: str) -> DataFrame:
    """The stream's usable rows with ``event``, their time as Spark's watermark needs it."""
    rows = live_rows(stream).where(F.col("segment_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.withColumn("event", F.timestamp_micros(epoch_micros(F.col("timestamp")))).withWatermark("event", lateness)


def _zone_less(event: Column) -> Column:
    """The way back from an ``event`` (whole seconds) to a zone-less time."""
    return F.timestamp_add("SECOND", F.unix_seconds(event), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def dedup_readings(stream: DataFrame, target: str, checkpoint: str, lateness: str = LATENESS, **trigger) -> StreamingQuery:
    """Keep each (segment, time) reading of the feed once, the first in topic order.

    The stream remembers a reading's first copy until the watermark passes it, and drops copies that are
    later than that.  A batch writes the readings that it met; ``read_readings`` takes each one's first copy.
    """
    table, position = BatchTable(target, FIRST_COPIES, day_of()), F.struct("partition", "offset")
    first = _timed_rows(stream, lateness).groupBy("segment_id", "timestamp", "event").agg(
        F.min_by(F.struct("record_id", "gmtts_str", "speed", "date_key", "hour_key", "partition", "offset"), position).alias("first"))
    return start(first.select("segment_id", "timestamp", "first.*"), table.write, checkpoint, output_mode="update", **trigger)


def read_readings(spark: SparkSession, target: str) -> DataFrame:
    """The readings so far, each once."""
    copies = BatchTable(target, FIRST_COPIES, day_of()).read(spark)
    return first_in_topic(copies, ["segment_id", "timestamp"]).select(*READINGS.names)


def windowed_speed(stream: DataFrame, target: str, checkpoint: str, minutes: int = 10, lateness: str = LATENESS,
                   **trigger) -> StreamingQuery:
    """Per segment and ``minutes``-long window aligned to the hour: readings, valid readings and speed sum.

    The stream keeps the messages of each open window, so that a reading sent again counts once, with its
    first copy.  A batch writes the windows that it changed; ``read_windowed_speed`` takes each one's last state.
    """
    table = BatchTable(target, WINDOWS, day_of("day"))
    message = F.struct("timestamp", "partition", "offset", "speed")
    windows = _timed_rows(stream, lateness).groupBy("segment_id", F.window("event", f"{minutes} minutes").alias("w")).agg(
        F.array_sort(F.collect_set(message)).alias("sent"))
    new = F.filter("sent", lambda m, k: (k == 0) | (F.get("sent", k - 1)["timestamp"] != m["timestamp"]))
    speeds = F.filter(F.transform(new, lambda m: m["speed"]), lambda speed: speed >= 0)
    begin, end = _zone_less(F.col("w.start")), _zone_less(F.col("w.end"))
    states = windows.select(
        "segment_id", begin.alias("window_start"), end.alias("window_end"), F.size(new).cast("bigint").alias("readings"),
        F.size(speeds).cast("bigint").alias("valid"), F.aggregate(speeds, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("speed_sum"),
        F.size("sent").cast("bigint").alias("messages"), F.date_format(begin, "yyyyMMdd").cast("int").alias("day"))
    return start(states, table.write, checkpoint, output_mode="update", **trigger)


def read_windowed_speed(spark: SparkSession, target: str) -> DataFrame:
    """The windowed speeds so far: of each window the state after its last message."""
    states = BatchTable(target, WINDOWS, day_of("day")).read(spark)
    last = keep_one_per_key(states, ["segment_id", "window_start"], [F.desc("messages")])
    return last.select("segment_id", "window_start", "window_end", "readings", "valid",
                       (F.col("speed_sum") / F.when(F.col("valid") > 0, F.col("valid"))).alias("avg_speed"))


def segment_state(stream: DataFrame, state: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Upsert each segment's latest reading (greatest time, then topic position) and its message count.

    Batch ``n`` writes a full snapshot made from the latest earlier snapshot and
    the batch's own per-segment summary; the table has one row per segment.
    """
    table = BatchTable(state, SEGMENT_STATE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = live_rows(batch).where(
            ~F.col("is_corrupt") & F.col("segment_id").isNotNull() & F.col("timestamp").isNotNull())
        summary = rows.groupBy("segment_id").agg(
            F.max_by(F.struct("timestamp", "speed", "partition", "offset"),
                     F.struct("timestamp", "partition", "offset")).alias("last"),
            F.count(F.lit(1)).alias("messages"))
        summary = summary.select("segment_id", "last.timestamp", "last.speed", "messages", "last.partition",
                                 "last.offset")
        previous = _latest_snapshot(spark, table, batch_id)
        merged = previous.unionByName(summary).groupBy("segment_id").agg(
            F.max_by(F.struct("timestamp", "speed", "partition", "offset"),
                     F.struct("timestamp", "partition", "offset")).alias("last"),
            F.sum("messages").alias("messages"))
        table.write(merged.select("segment_id", "last.timestamp", "last.speed", "messages", "last.partition",
                                  "last.offset"), batch_id)

    return start(stream, handle, checkpoint, **trigger)


def _latest_snapshot(spark: SparkSession, table: BatchTable, batch_id: int | None = None) -> DataFrame:
    """The newest snapshot written before ``batch_id`` (or the newest of all)."""
    ids = [b for b in table.batch_ids(spark) if batch_id is None or b < batch_id]
    if not ids:
        return spark.createDataFrame([], table.schema)
    return table.batch(spark, max(ids))


def read_segment_state(spark: SparkSession, state: str) -> DataFrame:
    """The current per-segment state: one row per segment."""
    return _latest_snapshot(spark, BatchTable(state, SEGMENT_STATE)).select(
        "segment_id", "timestamp", "speed", "messages")


def tap(stream: DataFrame, checkpoint: str, sink: str = "console", path: str | None = None) -> StreamingQuery:
    """Show raw messages as text while the stream runs (append mode).

    ``sink="console"`` prints each batch; ``sink="parquet"`` appends to ``path``.
    """
    shown = decode_envelope(stream).select("key", "value")
    writer = shown.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if sink == "parquet":
        return writer.format("parquet").option("path", path).trigger(availableNow=True).start()
    return writer.format(sink).start()


def latest_batch_csv(stream: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Overwrite one headered CSV file with the congestion rows of the latest micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = live_rows(batch).where(~F.col("is_corrupt")).select(*F_CONGESTION.columns)
        rows.coalesce(1).write.mode("overwrite").option("header", True).csv(path)

    return start(stream, handle, checkpoint, **trigger)
