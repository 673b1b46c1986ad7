"""The polled feed as a paged service: every snapshot is served in pages, numbered from 1.

How many pages a snapshot has is known only when one comes back short or missing, so a
reader asks for page after page until then.  Several readers share a long snapshot by taking every
n-th page each.  Pages are JSON arrays of records in files, ``<feed>/poll_id=<id>/page=<number>/``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from roadmart.schemas import FEED_FIELDS, struct
from roadmart.streaming.feed import update_time

RECORDS = struct("poll_id bigint, page int, " + ", ".join(f"{name} string" for name in FEED_FIELDS))


def _open(feed: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(feed) if "://" in feed else (fs.LocalFileSystem(), feed)


def fetch_page(feed: str, poll: int, page: int) -> list[dict]:
    """The records of one page; none if the snapshot has no such page."""
    files, root = _open(feed)
    folder = fs.FileSelector(f"{root}/poll_id={poll}/page={page}", allow_not_found=True)
    records: list[dict] = []
    for info in files.get_file_info(folder):
        if info.is_file and not info.base_name.startswith(("_", ".")):
            records += json.loads(files.open_input_stream(info.path).read())
    return records


class _Snapshot(InputPartition):
    """Every ``step``-th page of a poll, from ``first`` on."""

    def __init__(self, poll: int, first: int, step: int):
        self.poll, self.first, self.step = poll, first, step


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.feed, self.page_size = options["path"].rstrip("/"), int(options.get("pageSize", 100))
        self.readers = int(options.get("readersPerPoll", 1))

    def partitions(self) -> list[_Snapshot]:
        files, root = _open(self.feed)
        names = [info.base_name for info in files.get_file_info(fs.FileSelector(root))]
        polls = sorted(int(name.split("=")[1]) for name in names if name.startswith("poll_id="))
        return [_Snapshot(poll, first, self.readers) for poll in polls for first in range(1, self.readers + 1)]

    def read(self, part: _Snapshot) -> Iterator[pa.RecordBatch]:
        page = part.first
        while records := fetch_page(self.feed, part.poll, page):
            columns = {name: pa.array([r.get(name) for r in records], pa.string()) for name in FEED_FIELDS}
            yield pa.RecordBatch.from_pydict({"poll_id": pa.array([part.poll] * len(records), pa.int64()),
                                              "page": pa.array([page] * len(records), pa.int32()), **columns})
            if len(records) < self.page_size:
                break
            page += part.step


class PagedFeed(DataSource):
    """Options: ``path``, ``pageSize`` (100) and ``readersPerPoll`` (1)."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> StructType:
        return RECORDS

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options)


def read_feed(spark: SparkSession, feed: str, page_size: int = 100, readers_per_poll: int = 1) -> DataFrame:
    """All records of all pages of all polls: the feed's fields with ``poll_id`` and ``page``."""
    spark.dataSource.register(PagedFeed)
    return spark.read.format("paged_feed").options(pageSize=page_size, readersPerPoll=readers_per_poll).load(feed)


def land_feed(spark: SparkSession, feed: str, target: str, page_size: int = 100, readers_per_poll: int = 1) -> DataFrame:
    """Land every record of the feed as Parquet; what each page held: ``poll_id, page, records, newest, oldest``."""
    read_feed(spark, feed, page_size, readers_per_poll).write.parquet(target)
    landed = spark.read.schema(RECORDS).parquet(target)
    return landed.groupBy("poll_id", "page").agg(
        F.count(F.lit(1)).alias("records"), F.max(update_time()).alias("newest"), F.min(update_time()).alias("oldest"))
