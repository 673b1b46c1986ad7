"""Streaming loads: restarts, replays and batch boundaries do not change results."""

import datetime
import os

from pyspark.sql import functions as F

from roadmart import jobs
from roadmart.schemas import F_CONGESTION, MESSAGE
from roadmart.sources.topics import message_stream
from roadmart.streaming import congestion, feed, loads, producer
from roadmart.streaming.sinks import BatchTable, day_of
from tests.support import canonical, data_dir

FOLDER = "odd"


def _split_topic(spark, target, parts):
    """Land the topic as several files in offset order, as a bus would deliver it over time."""
    messages = spark.read.parquet(os.path.join(data_dir(FOLDER), "feed_messages.parquet"))
    bounds = messages.agg(F.min("offset"), F.max("offset")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}")
        messages.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step)) \
            .coalesce(1).write.parquet(path)
        paths.append(path)
    return messages, paths


def _landing(tmp_path, name):
    path = tmp_path / name
    path.mkdir()
    return str(path)


def _move_parts(paths, landing, which):
    for i in which:
        src = paths[i]
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"m{i:03d}-{f}"))


def _expected_load(messages):
    rows = congestion.live_rows(messages).where(F.col("record_id").isNotNull())
    return canonical(congestion.first_in_topic(rows, ["record_id"]).select(*F_CONGESTION.columns).collect())


def test_congestion_load_survives_restart_and_replay(spark, tmp_path):
    messages, parts = _split_topic(spark, str(tmp_path / "parts"), 4)
    landing = _landing(tmp_path, "topic")
    work = str(tmp_path / "work")
    _move_parts(parts, landing, [0, 1])
    q = loads.load_congestion(message_stream(spark, landing, max_files_per_trigger=1), f"{work}/fact",
                              f"{work}/rejects", f"{work}/checkpoint")
    loads.finish(q)
    _move_parts(parts, landing, [2, 3])
    q = loads.load_congestion(message_stream(spark, landing, max_files_per_trigger=1), f"{work}/fact",
                              f"{work}/rejects", f"{work}/checkpoint")
    loads.finish(q)
    table = BatchTable(f"{work}/fact", F_CONGESTION.schema, day_of())
    loaded = table.read(spark)
    assert canonical(loaded.collect()) == _expected_load(messages)
    assert loaded.count() == loaded.select("record_id").distinct().count()

    # A stream that has lost the commit of its last batch runs it again, with the same rows.
    before = canonical(table.read(spark).collect())
    last = max(int(name) for name in os.listdir(f"{work}/checkpoint/commits") if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.rename(f"{work}/checkpoint/commits/{name}", f"{work}/lost-{name}")
    loads.finish(loads.load_congestion(message_stream(spark, landing, max_files_per_trigger=1), f"{work}/fact",
                                       f"{work}/rejects", f"{work}/checkpoint"))
    assert os.path.exists(f"{work}/checkpoint/commits/{last}")
    assert canonical(table.read(spark).collect()) == before

    rejects = BatchTable(f"{work}/rejects", loads.REJECTS).read(spark)
    expected_rejects = congestion.congestion_rejects(congestion.live_rows(messages))
    assert canonical(rejects.collect()) == canonical(expected_rejects.collect())


def test_stateful_streams_do_not_depend_on_batch_boundaries(spark, tmp_path):
    messages, parts = _split_topic(spark, str(tmp_path / "parts"), 4)
    results = {}
    for label, per_trigger in (("one", None), ("many", 1)):
        landing = _landing(tmp_path, f"topic-{label}")
        _move_parts(parts, landing, range(4))
        work = str(tmp_path / f"work-{label}")
        loads.finish(loads.windowed_speed(message_stream(spark, landing, per_trigger), f"{work}/windows",
                                          f"{work}/c1"))
        loads.finish(loads.segment_state(message_stream(spark, landing, per_trigger), f"{work}/state",
                                         f"{work}/c2"))
        loads.finish(loads.dedup_readings(message_stream(spark, landing, per_trigger), f"{work}/dedup",
                                          f"{work}/c3"))
        results[label] = (
            canonical(loads.read_windowed_speed(spark, f"{work}/windows").collect()),
            canonical(loads.read_segment_state(spark, f"{work}/state").collect()),
            canonical(loads.read_readings(spark, f"{work}/dedup").collect()),
        )
    assert results["one"] == results["many"]
    assert sum(results["one"][1].values()) > 0


def _live_feed(spark, work, polls, landings, files):
    """Run both halves of the live feed after each landing, as if they had been stopped in between."""
    for low, high in landings:
        producer.land_snapshots(polls.where(F.col("poll_id").between(low, high)), f"{work}/snapshots")
        loads.finish(producer.publish(spark, f"{work}/snapshots", f"{work}/topic", f"{work}/published", files))
        if low % 2:  # the consumer misses some rounds
            continue
        loads.finish(loads.load_first_published(producer.published_stream(spark, f"{work}/topic", files), f"{work}/fact",
                                                f"{work}/rejects", f"{work}/loaded"))
    return (canonical(producer.published_readings(spark, f"{work}/topic").select("segmentid", "last_updt", "poll_id").collect()),
            canonical(loads.read_first_published(spark, f"{work}/fact").collect()))


def test_live_feed_survives_restarts_of_both_halves(spark, tmp_path):
    polls = spark.read.parquet(os.path.join(data_dir(FOLDER), "feed_polls.parquet")).where("poll_id <= 60").cache()
    at_once = _live_feed(spark, str(tmp_path / "once"), polls, [(0, 60)], None)
    cut = _live_feed(spark, str(tmp_path / "cut"), polls, [(0, 1), (2, 20), (21, 22), (23, 40), (42, 60)], 1)
    late = polls.where("poll_id = 41")
    assert late.count() and cut != at_once  # the second run has skipped a poll
    whole = _live_feed(spark, str(tmp_path / "whole"), polls, [(0, 1), (2, 20), (21, 41), (42, 60)], 2)
    assert whole == at_once
    want = feed.incremental_readings(polls).select("segmentid", "last_updt", "first_poll_id")
    assert at_once[0] == canonical(want.collect()) and sum(at_once[1].values()) > 50


def test_a_copy_published_earlier_replaces_the_loaded_one(spark, tmp_path):
    """Made-up messages: the winner arrives last, from a partition that was read late."""
    def message(partition, offset, minute, speed, at="10:20:30.0"):
        value = '{"segmentid":"7","_last_updt":"2024-12-30 %s","_traffic":"%d"}' % (at, speed)
        return (None, value.encode(), "t", partition, offset, datetime.datetime(2024, 12, 30, 10, minute), 0)

    first = [message(0, 5, 30, 1), message(0, 9, 20, 2)]  # offset decides within a partition, not the time
    second = [message(1, 0, 25, 3), message(1, 1, 21, 4), message(2, 0, 25, 5, "10:20:59.5")]
    orders = [[first, second], [second, first], [first + second], [second, first, first]]
    for k, batches in enumerate(orders):
        work = str(tmp_path / str(k))
        for rows in batches:
            spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{work}/topic")
            loads.finish(loads.load_first_published(message_stream(spark, f"{work}/topic"), f"{work}/fact", f"{work}/rejects",
                                                    f"{work}/checkpoint"))
        assert [r.speed for r in loads.read_first_published(spark, f"{work}/fact").collect()] == [3], k


class ParquetStandIn:
    """Answers the two calls the database append makes, backed by a Parquet folder (test only)."""

    def __init__(self, path):
        self.path = path

    def read_where(self, spark, table, columns, where):
        if not os.path.exists(self.path):
            return spark.createDataFrame([], F_CONGESTION.schema).select(*columns)
        return spark.read.parquet(self.path).where(F.expr(where)).select(*columns)

    def write(self, df, table, mode="append"):
        df.write.mode(mode).parquet(self.path)


def test_database_append_is_replay_safe(spark, tmp_path):
    messages, parts = _split_topic(spark, str(tmp_path / "parts"), 3)
    landing = _landing(tmp_path, "topic")
    _move_parts(parts, landing, range(3))
    sink = ParquetStandIn(str(tmp_path / "table"))
    for run in ("first", "replayed from scratch"):
        q = loads.load_congestion_jdbc(message_stream(spark, landing, max_files_per_trigger=1), sink, "f_congestion",
                                       str(tmp_path / f"rejects-{run}"), str(tmp_path / f"checkpoint-{run}"))
        loads.finish(q)
        loaded = spark.read.parquet(sink.path)
        assert canonical(loaded.collect()) == _expected_load(messages), run


def test_upsert_decodes_each_message_once(spark, monkeypatch):
    read, messages = spark.sparkContext.accumulator(0), jobs._messages

    def counted(value):
        read.add(1)
        return value

    passed = F.udf(counted, "binary").asNondeterministic()
    monkeypatch.setattr(jobs, "_messages", lambda *of: messages(*of).withColumn("value", passed("value")))
    jobs.congestion_upsert_batch(spark, data_dir(FOLDER)).collect()
    assert read.value == messages(spark, data_dir(FOLDER)).count()
