"""Shared helpers for the tests: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

SPARK_TO_DUCK = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "array<string>": "VARCHAR[]",
}


def data_dir(name: str) -> str:
    """A table folder (``sf0.01``, ``odd``, ...) under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in sorted(os.listdir(root)):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{os.path.join(root, entry)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def canonical(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset, with the same column names and types."""
    rel = con.sql(sql)
    expected_cols = [c for c in rel.columns]
    expected_types = [str(t) for t in rel.types]
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got_types = [SPARK_TO_DUCK.get(t, t) for _, t in df.dtypes]
    assert got_types == expected_types, (got_types, expected_types)
    got, want = canonical(spark_rows(df)), canonical(rel.fetchall())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} sql={sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
