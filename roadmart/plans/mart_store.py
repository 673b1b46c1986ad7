"""The mart's home: eight stored tables that a refresh brings up to date, all at once.

A table is stored in parts (the months of a fact, a whole dimension).  A refresh writes the new
tables next to the stored ones, counts broken constraints on the way, compares both sides by key,
and keeps the new files only of parts that changed.  One small commit file names the parts that make up
the mart; it appears when everything is written, so readers see the mart before or after a refresh
and never in between, and a failed refresh changes nothing.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadmart.operators.quality import constraint_checks
from roadmart.schemas import MART_TABLES, MartTable, struct
from roadmart.session import checkpoint_dir

CHANGES = struct("table_name string, rows_before bigint, inserted bigint, updated bigint, deleted bigint, rows_after bigint")
FINDINGS = struct("table_name string, check string, column string, violations bigint")
#: The day key that sorts a fact's rows into months.
DAY_KEY = {"f_violation": "violation_date_key", "f_congestion": "date_key", "f_crash": "crash_date_key"}
FILES = 32  # a part's rows are written by at most this many tasks


class MartLoadError(RuntimeError):
    """Raised when a table would break its primary key; the stored mart stays as it was."""


def mart_home(spark: SparkSession) -> str:
    """Where the mart lives: the setting ``spark.roadmart.home``, else ``mart`` in the shared checkpoint folder."""
    return spark.conf.get("spark.roadmart.home", None) or f"{checkpoint_dir(spark)}/mart"


class MartStore:
    def __init__(self, spark: SparkSession, home: str | None = None):
        self.spark = spark
        self.home = (home or mart_home(spark)).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.home}/{name}")

    # -- commits -----------------------------------------------------------------------
    def _last_commit(self) -> tuple[int, dict]:
        """The newest commit's number and content: per table its parts' folders, its rows and its findings."""
        if not self._fs.exists(self._path("commits")):
            return 0, {}
        names = [s.getPath().getName() for s in self._fs.listStatus(self._path("commits"))]
        last = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
        if not last:
            return 0, {}
        text = self.spark.read.text(f"{self.home}/commits/{last:08d}.json", wholetext=True).first()[0]
        return last, json.loads(text)

    def _commit(self, number: int, content: dict) -> None:
        draft, final = self._path(f"commits/.{uuid.uuid4().hex}"), self._path(f"commits/{number:08d}.json")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(json.dumps(content), "utf-8"))
        stream.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise MartLoadError(f"another refresh has finished meanwhile: {final}")

    # -- reads -------------------------------------------------------------------------
    def _read(self, table: str, parts: dict[str, str]) -> DataFrame:
        schema = MART_TABLES[table].schema
        paths = [f"{self.home}/{folder}" for folder in parts.values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, table: str) -> DataFrame:
        """A stored table as of the last refresh; empty before the first one."""
        return self._read(table, self._last_commit()[1].get(table, {}).get("parts", {}))

    def findings(self) -> DataFrame:
        """Range, length and NULL violations in the stored tables, as counted when they were written."""
        content = self._last_commit()[1]
        rows = [(table, *finding) for table, entry in content.items() for finding in entry["findings"]]
        return self.spark.createDataFrame(rows, FINDINGS)

    # -- refresh -----------------------------------------------------------------------
    def refresh(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Bring the stored tables up to date; what changed in each: ``rows_before, inserted, updated, deleted, rows_after``.

        Rows match by primary key, and those of a table without one as a whole, as often as they occur.
        Duplicate or NULL keys raise ``MartLoadError``; other broken constraints are kept as ``findings``.
        """
        number, content = self._last_commit()
        changes = []
        for name, df in tables.items():
            entry = content.get(name, {"parts": {}})
            folder = f"{name}/{number + 1:08d}-{uuid.uuid4().hex[:8]}"
            found = self._write(df, MART_TABLES[name], folder)
            written = {s.getPath().getName(): f"{folder}/{s.getPath().getName()}"
                       for s in self._fs.listStatus(self._path(folder)) if s.isDirectory()}
            counts, changed = self._compare(MART_TABLES[name], entry["parts"], written)
            for part in set(written) - changed:
                self._fs.delete(self._path(written[part]), True)
            parts = {part: written[part] if part in changed else entry["parts"][part] for part in written}
            content[name] = {"parts": parts, "findings": found}
            changes.append((name, *counts))
        self._commit(number + 1, content)
        return self.spark.createDataFrame(changes, CHANGES)

    def _write(self, df: DataFrame, table: MartTable, folder: str) -> list[tuple[str, str, int]]:
        """Write a table in parts, and return the constraints that its rows break, with how often."""
        checks, seen = constraint_checks(table), Observation()
        observed = df.observe(seen, *[F.count_if(broken).alias(f"c{k}") for k, (_, _, broken) in enumerate(checks)])
        (observed.withColumn("part", _part(table.name))
         .repartition("part", F.pmod(F.xxhash64(*(table.key or table.columns)), F.lit(FILES)))
         .write.partitionBy("part").parquet(f"{self.home}/{folder}"))
        found = [(kind, column, seen.get[f"c{k}"]) for k, (kind, column, _) in enumerate(checks) if seen.get[f"c{k}"]]
        if any(kind == "not_null" and column in table.key for kind, column, _ in found):
            raise MartLoadError(f"{table.name} has NULL keys: {found}")
        return found

    def _compare(self, table: MartTable, old: dict[str, str], new: dict[str, str]) -> tuple[tuple, set[str]]:
        """The counts of a refresh's result for one table, and the parts that differ."""
        compare = _compare_by_key if table.key else _compare_whole_rows

        old_rows, new_rows = (self._read(table.name, parts).withColumn("part", _part(table.name)) for parts in (old, new))
        rows = compare(old_rows, new_rows, table).collect()
        if repeated := sum(r.repeated for r in rows):
            raise MartLoadError(f"{table.name} has {repeated} rows with a key that another row has")
        before, inserted, updated, deleted, after = (
            sum(r[c] for r in rows) for c in ("before", "inserted", "updated", "deleted", "after"))
        differ = {f"part={part}" for r in rows if r.inserted or r.updated or r.deleted for part in (r.old_part, r.new_part)}
        return (before, inserted, updated, deleted, after), differ | (set(new) - set(old))


def _part(table: str) -> Column:
    """The part that a row belongs to: the month of its day key as ``yyyyMM``, 0 without one and in dimensions."""
    return F.coalesce(F.floor(F.col(DAY_KEY[table]) / 100), F.lit(0)).cast("int") if table in DAY_KEY else F.lit(0)


def _digest(columns: list[str]) -> Column:
    """A hash that also tells which values are NULL."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _compare_by_key(old: DataFrame, new: DataFrame, table: MartTable) -> DataFrame:
    """Counts for each pair of an old and a new part."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*table.key).agg(F.max("part").alias(f"{name}_part"), F.max(_digest(table.columns)).alias(f"{name}_row"),
                                          F.count(F.lit(1)).alias(f"{name}_n"))

    both = side(old, "old").join(side(new, "new"), list(table.key), "full")
    is_old, is_new = F.col("old_n").isNotNull(), F.col("new_n").isNotNull()
    return both.groupBy("old_part", "new_part").agg(
        F.count_if(is_old).alias("before"), F.count_if(is_new).alias("after"), F.count_if(~is_old).alias("inserted"),
        F.count_if(~is_new).alias("deleted"), F.count_if(F.col("old_row") != F.col("new_row")).alias("updated"),
        F.coalesce(F.sum(F.col("new_n") - 1), F.lit(0)).alias("repeated"))


def _compare_whole_rows(old: DataFrame, new: DataFrame, table: MartTable) -> DataFrame:
    """Counts for each part; rows are alike if all columns are, and count as often as they occur."""
    sides = [df.groupBy("part", *table.columns).agg(F.count(F.lit(1)).alias("n")).withColumn("sign", F.lit(sign))
             for df, sign in ((old, -1), (new, 1))]
    rows = reduce(DataFrame.unionByName, sides).groupBy("part", *table.columns).agg(
        F.coalesce(F.sum(F.when(F.col("sign") < 0, F.col("n"))), F.lit(0)).alias("was"),
        F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col("n"))), F.lit(0)).alias("now"))
    more = F.greatest(F.col("now") - F.col("was"), F.lit(0))
    fewer = F.greatest(F.col("was") - F.col("now"), F.lit(0))
    return rows.groupBy(F.col("part").alias("old_part"), F.col("part").alias("new_part")).agg(
        F.sum("was").alias("before"), F.sum("now").alias("after"), F.sum(more).alias("inserted"), F.sum(fewer).alias("deleted"),
        F.lit(0).alias("updated"), F.lit(0).alias("repeated"))
