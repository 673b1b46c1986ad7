"""Relational building blocks: tagging, filtering, keys, dedup and set operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Largest row count a derived lookup table may have to be shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_last(*cols: ColumnOrName) -> list[Column]:
    return [_col(c).asc_nulls_last() for c in cols]


def asc_nulls_first(*cols: ColumnOrName) -> list[Column]:
    return [_col(c).asc_nulls_first() for c in cols]


def tag_and_pad(df: DataFrame, tags: dict[str, object] | None = None,
                pads: dict[str, T.DataType | str] | None = None) -> DataFrame:
    """Add constant label columns and typed NULL columns for fields a feed lacks."""
    new = {name: F.lit(value) for name, value in (tags or {}).items()}
    new.update({name: F.lit(None).cast(kind) for name, kind in (pads or {}).items()})
    return df.withColumns(new)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows whose business key has a NULL part."""
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def drop_sentinel(df: DataFrame, col: str, floor: int = -1) -> DataFrame:
    """Keep rows whose value is above ``floor``; the sentinel and NULL go, zero stays."""
    return df.where(F.col(col) > F.lit(floor))


def union_distinct(*frames: DataFrame) -> DataFrame:
    """SQL ``UNION``: the union by column name, with duplicates removed once at the end."""
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def distinct_members(df: DataFrame, cols: Sequence[ColumnOrName]) -> DataFrame:
    """Distinct attribute tuples of a wide table (partial aggregation before the shuffle)."""
    return df.select(*cols).distinct()


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first in ``order``.

    Written as a top-1 window, which Spark plans with a group limit on both sides
    of the shuffle, so repeated keys are thinned out before they move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n."""
    return rank_in_group(df, keys, order, name).where(F.col(name) <= n)


def surrogate_key(df: DataFrame, name: str, order: Sequence[Column], partitions: int | None = None,
                  key_type: str = "int") -> DataFrame:
    """Number all rows 1..n without gaps in a global order, without a single-task sort.

    The rows are range-partitioned on the order, sorted inside each partition and
    given a per-partition position; the numbered rows are checkpointed so every
    later use sees the same numbering, then each partition's offset (a table with
    one row per partition) is added.
    """
    spark = df.sparkSession
    from roadmart.session import checkpoint_dir

    checkpoint_dir(spark)
    # Without an explicit count the range shuffle uses the session's partition count,
    # which adaptive execution shrinks to fit the data; coalesced ranges stay in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    numbered = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + position + 1).cast(key_type))
        .drop("_mid", "_part", "_offset")
    )


def latest_n(df: DataFrame, order: Sequence[Column], n: int, partition_by: Sequence[str] | None = None,
             name: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order``, overall or per partition key.

    Per key this is a ranked window with a group limit; overall, a sort with a
    limit, which Spark runs as a per-task top-n merged once.
    """
    if partition_by:
        return top_n_per_group(df, partition_by, order, n, name or "rank")
    return df.orderBy(*order).limit(n)


def repeated_keys(df: DataFrame, key: str, min_count: int = 2, name: str = "rows") -> DataFrame:
    """Keys held by at least ``min_count`` rows.  Counting the key itself means NULL never qualifies."""
    return df.groupBy(key).agg(F.count(key).alias(name)).where(F.col(name) >= min_count)


def count_distinct_keys(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Exact number of distinct non-NULL values, as one row."""
    return df.agg(F.count_distinct(col).alias(name))


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "rows") -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def staged_sql(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over intermediate DataFrames passed by name, without global views."""
    return spark.sql(query, **frames)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows_at_most: int | None = None,
                      materialize: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    ``rows_at_most`` is a bound the caller knows by construction (a generated
    calendar, a table with one row per partition); otherwise the rows are counted
    once, stopping just past the bound.  With ``materialize`` the frame is first
    checkpointed, so a small table derived from large inputs is computed once and
    both the count and the join read the stored rows.  Above the bound the frame
    is returned unhinted and the join falls back to a shuffle join (which
    adaptive execution may still turn into a broadcast if the runtime size
    allows it).
    """
    if rows_at_most is not None and rows_at_most <= max_rows:
        return F.broadcast(df)
    if materialize:
        from roadmart.session import checkpoint_dir

        checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_equal(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """Conjunction of pairwise ``<=>`` comparisons."""
    return reduce(lambda a, b: a & b, [lc.eqNullSafe(rc) for lc, rc in zip(left, right)])
