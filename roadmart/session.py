"""Session helpers: a well-configured local session and a shared work folder.

Jobs that must write (mart refreshes, stream checkpoints, exports) keep their
files under the cluster's shared checkpoint folder, read from the session
setting ``spark.checkpoint.dir``.  A local session without that setting gets a
fresh private folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH = 4 << 20  # bytes of rows that go to a Python function at once
# Parquet counts rows before it looks at their size; these let rows of a megabyte fill a page or a row group on their own.
_WIDE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1", "parquet.block.size": str(32 << 20)}


def local_session(cores: int | str = "*", app: str = "roadmart", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); a local session
    without one gets a new private folder, which is then also registered as the
    context's checkpoint directory so ``DataFrame.checkpoint`` works.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadmart-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, rows reach Python functions by a few megabytes, and not by 10,000 of any size."""
    before = spark.conf.get(BATCH_KEY, None)
    spark.conf.set(BATCH_KEY, str(min(_BATCH, int(before or _BATCH))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_KEY)
        else:
            spark.conf.set(BATCH_KEY, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    Cuts the lineage like a checkpoint, but compressed and column-wise: later
    reads fetch only the columns they use and survive lost executors.  The memory
    it takes depends on neither the number of rows nor their width.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    with small_batches(df.sparkSession):
        df.write.options(**_WIDE_ROWS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of one job."""
    base = checkpoint_dir(spark)
    if "://" in base:
        return f"{base}/{purpose}-{uuid.uuid4().hex}"
    path = os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")
    os.makedirs(path, exist_ok=True)
    return path
