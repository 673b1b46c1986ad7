"""Landed batch sources: one dataset per name under a common root.

Two layouts are understood:
  * ``parquet`` - ``<root>/<name>.parquet`` (a file or a folder of parts);
  * ``csv``     - ``<root>/<name>/<name>.csv`` with a header row.
Fixed-layout CSV extracts are bound to their declared schema by position; the
crash extract is bound by column name and keeps only its declared columns.
Values that do not fit their declared type become NULL; no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.operators.quality import conform_to_contract
from roadmart.schemas import BOUND_BY_NAME, SOURCE_SCHEMAS


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    root = root.rstrip("/")
    if fmt == "parquet":
        return f"{root}/{name}.parquet"
    if fmt == "csv":
        return f"{root}/{name}/{name}.csv"
    raise ValueError(f"unknown source format {fmt!r}")


#: Text comes back as it was written: outer spaces stay, a quote is doubled, and a quoted value may hold
#: line breaks.  Files with such values can't be split, so large extracts should come as folders of files.
EXACT_TEXT = {"escape": '"', "multiLine": True, "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV bound to ``schema`` by position; bad fields become NULL."""
    return spark.read.csv(path, schema=schema, header=True, mode="PERMISSIVE", enforceSchema=True, **EXACT_TEXT)


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with names from the header and types inferred from the data (an extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True, **EXACT_TEXT)


def csv_scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with every column read as text, for binding by name afterwards."""
    return spark.read.csv(path, header=True, inferSchema=False, **EXACT_TEXT)


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One landed dataset with its declared schema applied."""
    schema = SOURCE_SCHEMAS[name]
    path = source_path(root, name, fmt)
    if fmt == "csv":
        if name in BOUND_BY_NAME:
            return conform_to_contract(csv_scan_text(spark, path), schema, by_name=True)
        return csv_scan_typed(spark, path, schema)
    return conform_to_contract(spark.read.parquet(path), schema, by_name=True)


def load_sources(spark: SparkSession, root: str, fmt: str = "parquet",
                 names: tuple[str, ...] = tuple(SOURCE_SCHEMAS), register: bool = True) -> dict[str, DataFrame]:
    """Load each named dataset under ``root`` and register it as a temporary view."""
    frames = {}
    for name in names:
        df = read_source(spark, root, name, fmt)
        if register:
            df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def ingest(spark: SparkSession, root: str, target: str, fmt: str = "csv", names: tuple[str, ...] = tuple(SOURCE_SCHEMAS)) -> DataFrame:
    """Store each named extract as a typed Parquet table under ``target``, and profile what was read.

    One row per source and column: ``rows`` read, ``filled`` values (neither NULL nor empty) and, for text,
    the number of characters in ``chars``.  Compared with the same figures of the sender, they show that
    nothing was lost.  They are counted while the table is written, so each extract is read once.
    """
    profile = []
    for name in names:
        df, seen = read_source(spark, root, name, fmt), Observation()
        texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
        counts = [F.count(F.lit(1)).alias("rows")]
        for column in df.columns:
            filled = F.col(column).isNotNull() & (F.col(column) != "" if column in texts else F.lit(True))
            counts.append(F.count_if(filled).alias(f"filled_{column}"))
            if column in texts:
                counts.append(F.coalesce(F.sum(F.length(column)), F.lit(0)).alias(f"chars_{column}"))
        df.observe(seen, *counts).write.parquet(source_path(target, name))
        profile += [(name, column, seen.get["rows"], seen.get[f"filled_{column}"], seen.get.get(f"chars_{column}")) for column in df.columns]
    return spark.createDataFrame(profile, "source string, column string, rows bigint, filled bigint, chars bigint")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet`` as it is (message topics, feed snapshots)."""
    return spark.read.parquet(source_path(root, name, "parquet"))
