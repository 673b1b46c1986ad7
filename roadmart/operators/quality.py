"""Data-quality operators: conforming to a contract and auditing keys, matches and constraints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.schemas import SMALLINT_MAX, SMALLINT_MIN, MartTable


def conform_to_contract(df: DataFrame, schema: T.StructType, by_name: bool = True) -> DataFrame:
    """Give a table the declared column names, order and types.

    By name, columns are found regardless of letter case; extra columns are
    dropped and a declared column missing from the input is all NULL.  By
    position, the i-th input column becomes the i-th declared column.  Values that
    do not convert become NULL instead of failing the job.
    """
    if by_name:
        lookup = {c.lower(): c for c in df.columns}
        sources = [lookup.get(f.name.lower()) for f in schema.fields]
    else:
        sources = list(df.columns[: len(schema.fields)]) + [None] * max(0, len(schema.fields) - len(df.columns))
    current = dict(df.dtypes)
    cols = []
    for f, src in zip(schema.fields, sources):
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif current[src] == f.dataType.simpleString():
            cols.append(F.col(f"`{src}`").alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def audit_ambiguous(df: DataFrame, key: str | Sequence[str], candidate: str, name: str = "matches") -> DataFrame:
    """Rows of keys that a lookup matched to two or more distinct candidates.

    Each row gets the key's number of distinct non-NULL candidates.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.groupBy(*keys).agg(F.count_distinct(candidate).alias(name)).where(F.col(name) >= 2)
    return df.where(F.col(candidate).isNotNull()).join(counts, keys, "inner")


def audit_unmatched(df: DataFrame, fk: str, dim: DataFrame | None = None, dim_key: str | None = None) -> DataFrame:
    """Rows whose lookup found nothing: a NULL foreign key, or (given a dimension) a
    key that has no dimension row."""
    if dim is None:
        return df.where(F.col(fk).isNull())
    keys = dim.select(F.col(dim_key or fk).alias(fk)).distinct()
    return df.where(F.col(fk).isNull()).unionByName(df.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti"))


def audit_variants(df: DataFrame, key: str, attr: str, min_variants: int = 2, name: str = "rows") -> DataFrame:
    """The different values of ``attr`` recorded for each key that has several, with row counts."""
    pairs = df.where(F.col(key).isNotNull() & F.col(attr).isNotNull()).groupBy(key, attr).agg(
        F.count(F.lit(1)).alias(name))
    variants = F.count(F.lit(1)).over(Window.partitionBy(key))
    return pairs.withColumn("_variants", variants).where(F.col("_variants") >= min_variants).drop("_variants")


def key_audit(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: total rows, rows with a NULL key part, and distinct full keys held by several rows."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    duplicated = (
        df.where(~any_null).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1)).scalar()
    )
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("null_keys")).select(
        F.col("rows").cast("bigint"), F.col("null_keys").cast("bigint"),
        F.coalesce(duplicated, F.lit(0)).cast("bigint").alias("duplicate_keys"),
    )


def constraint_checks(table: MartTable) -> list[tuple[str, str, Column]]:
    """(check kind, column, row-level violation predicate) for a table's declared constraints."""
    checks: list[tuple[str, str, Column]] = []
    for c in table.not_null:
        checks.append(("not_null", c, F.col(c).isNull()))
    for c in table.small_ints:
        checks.append(("smallint_range", c, (F.col(c) < SMALLINT_MIN) | (F.col(c) > SMALLINT_MAX)))
    for c, n in table.max_lengths.items():
        checks.append(("max_length", c, F.length(F.col(c)) > n))
    return checks


def audit_constraints(df: DataFrame, table: MartTable) -> DataFrame:
    """Count violations of the table's declared constraints in one pass, plus its key audit.

    Returns one row per check: ``table_name, check, column, violations``.  The
    primary-key check counts rows whose key is held by another row too.
    """
    checks = constraint_checks(table)
    aggs = [F.count_if(pred).cast("bigint").alias(f"c{i}") for i, (_, _, pred) in enumerate(checks)]
    rows = []
    if aggs:
        counts = df.agg(*aggs)
        stack = ", ".join(f"'{kind}', '{col}', c{i}" for i, (kind, col, _) in enumerate(checks))
        rows.append(counts.selectExpr(f"stack({len(checks)}, {stack}) as (check, column, violations)"))
    if table.key:
        dup = (
            df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in table.key]))
            .groupBy(*table.key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
            .select(F.lit("primary_key").alias("check"), F.lit(",".join(table.key)).alias("column"), "violations")
        )
        rows.append(dup)
    out = reduce(lambda a, b: a.unionByName(b), rows)
    return out.select(F.lit(table.name).alias("table_name"), "check", "column", "violations")
