"""Replay-safe sinks for micro-batches.

``foreachBatch`` is at-least-once: after a failure a micro-batch may run again.
These sinks make a re-run harmless by writing each batch to its own folder,
``batch_id=<n>``, computed only from the input batch and the folders of earlier
batches.  Running batch ``n`` again overwrites its folder with the same rows, and
the stream's checkpoint decides which batches are committed.

Tables that are keyed also carry a partition column (for example the day of the
reading), so checking a batch against what is already loaded only reads the
partitions that the batch touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.operators.relational import bounded_broadcast

BATCH = "batch_id"


class BatchTable:
    """A table written one micro-batch at a time.

    Layout: ``<path>/_part=<p>/batch_id=<n>/`` when a partition function is
    given (for example the day of a reading), else ``<path>/batch_id=<n>/``.
    Batch ``n`` replaces only its own folders, so re-running it is harmless, and
    reads for one batch list and scan only the partitions the batch touches.
    """

    PART = "_part"
    FILES = 32
    NULL_PART = "__HIVE_DEFAULT_PARTITION__"

    def __init__(self, path: str, schema: T.StructType, partition: Callable[[], Column] | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition

    # -- file system helpers -----------------------------------------------------------
    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _exists(self, spark: SparkSession, path: str) -> bool:
        fs, jvm = self._fs(spark)
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))

    def _part_dir(self, value) -> str:
        return f"{self.path}/{self.PART}={self.NULL_PART if value is None else value}"

    def existing_parts(self, spark: SparkSession) -> list:
        """Partition values present on storage (one listing of the top folder)."""
        if not self.partition or not self._exists(spark, self.path):
            return []
        fs, jvm = self._fs(spark)
        found = []
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self.path)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{self.PART}="):
                value = name.split("=", 1)[1]
                found.append(None if value == self.NULL_PART else int(value))
        return found

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Batch ids present on storage for an unpartitioned table (one listing)."""
        if self.partition or not self._exists(spark, self.path):
            return []
        fs, jvm = self._fs(spark)
        return [int(st.getPath().getName().split("=", 1)[1])
                for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self.path))
                if st.isDirectory() and st.getPath().getName().startswith(f"{BATCH}=")]

    def _full_schema(self) -> T.StructType:
        fields = list(self.schema.fields)
        if self.partition:
            fields.append(T.StructField(self.PART, T.IntegerType(), True))
        fields.append(T.StructField(BATCH, T.LongType(), True))
        return T.StructType(fields)

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        paths = [p for p in paths if self._exists(spark, p)]
        if not paths:
            return spark.createDataFrame([], self._full_schema())
        return spark.read.schema(self._full_schema()).option("basePath", self.path).parquet(*paths)

    # -- reads and writes --------------------------------------------------------------
    def parts_of(self, df: DataFrame) -> list:
        """Distinct partition values of some rows (bounded by the number of partitions, not rows)."""
        return [r[0] for r in df.select(self.partition().alias(self.PART)).distinct().collect()]

    def before(self, spark: SparkSession, batch_id: int, parts: list | None = None) -> DataFrame:
        """Rows written by batches before ``batch_id``, optionally only in some partitions."""
        if self.partition and parts is not None:
            df = self._read(spark, [self._part_dir(p) for p in parts])
        else:
            df = self._read(spark, [self.path])
        return df.where(F.col(BATCH) < batch_id).select(*self.schema.names)

    def batch(self, spark: SparkSession, batch_id: int, parts: list | None = None) -> DataFrame:
        """Rows written by one batch (give its partitions to avoid listing the others)."""
        if self.partition and parts is not None:
            df = self._read(spark, [f"{self._part_dir(p)}/{BATCH}={batch_id}" for p in parts])
        elif self.partition:
            df = self._read(spark, [self.path])
        else:
            df = self._read(spark, [f"{self.path}/{BATCH}={batch_id}"])
        return df.where(F.col(BATCH) == batch_id).select(*self.schema.names)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace this batch's folders with ``df``; a partition's rows go to up to ``FILES`` tasks."""
        out = df.select(*self.schema.names)
        if self.partition:
            (out.withColumn(self.PART, self.partition()).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
             .repartition(self.PART, F.pmod(F.xxhash64(*self.schema.names), F.lit(self.FILES)))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.PART, BATCH).parquet(self.path))
        else:
            out.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows written so far."""
        return self._read(spark, [self.path]).select(*self.schema.names)


def day_of(column: str = "date_key") -> Callable[[], Column]:
    """Partition function: a ``yyyyMMdd`` day key column as it is (for live streams)."""
    return lambda: F.col(column).cast("int")


def month_of(column: str = "date_key") -> Callable[[], Column]:
    """Partition function: the ``yyyyMM`` month of a day key (for tables holding long history)."""
    return lambda: F.floor(F.col(column) / 100).cast("int")


def insert_only(incoming: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """The incoming rows whose key is not in ``existing`` (an insert-only merge).

    The incoming keys (a micro-batch, bounded by the trigger's size) probe the
    existing rows first, so only the few keys already present travel to the
    final anti-join and the existing table is scanned, never shuffled.
    """
    keys = list(key)
    probe = incoming.select(*keys).distinct()
    present = existing.select(*keys).join(bounded_broadcast(probe), keys, "left_semi").distinct()
    return incoming.join(present, keys, "left_anti")
