"""Whiten embeddings: project them on the main components of their covariance, each scaled to variance 1.

Vectors are taken in fixed point, so their sums are exact and do not depend on how rows are
partitioned.  The sums and the covariance are gathered over all rows; only these, whose size depends
on the number of dimensions alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm import contour


@dataclass
class Whitening:
    """What ``fit`` learned from ``n`` vectors: their sums, and per component its variance and projection."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    projection: np.ndarray  # dimensions x components, scaled to variance 1
    explained: np.ndarray  # share of the whole variance
    identity_error: float  # largest entry by which the whitened covariance differs from the identity


def fixed_point(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """The vector's entries as whole numbers, ``floor(scale * entry) + shift``.

    NULL for a NULL vector and for one with an entry that is NULL, infinite or not a number.
    """
    entries = vector.cast("array<double>")
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(entries, lambda c: (F.floor(c * scale) + shift).cast("long")))


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _few_tasks(vectors: DataFrame) -> DataFrame:
    """Fewer, larger tasks, so that the number of partial sums depends on the cluster, not on the data."""
    return vectors.coalesce(4 * vectors.sparkSession.sparkContext.defaultParallelism)


def _sums(vectors: DataFrame, size: int) -> np.ndarray:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_matrix(b.column(0), size).sum(axis=0) for b in batches), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_pydict({"at": np.arange(size), "total": total})

    parts = _few_tasks(vectors).mapInArrow(add, "at long, total long")
    rows = parts.groupBy("at").agg(F.sum("total").alias("total")).collect()
    return np.array([total for _, total in sorted(map(tuple, rows))], np.int64)


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The covariance of the centred vectors times ``projection``, over all rows."""
    size = len(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((projection.shape[1],) * 2)
        for batch in batches:
            centred = (_matrix(batch.column(0), size) - sums / n) @ projection
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "line": list(total)})

    def add(key: tuple, lines: pa.Table) -> pa.Table:
        total = np.vstack(lines["line"].to_numpy()).sum(axis=0)
        return pa.table({"at": [key[0].as_py()], "line": [total]})

    schema = "at long, line array<double>"
    rows = _few_tasks(vectors).mapInArrow(multiply, schema).groupBy("at").applyInArrow(add, schema).collect()
    return np.array([line for _, line in sorted(map(tuple, rows))]) / n


def fit(vectors: DataFrame, components: int = 8, vector_col: str = "vector") -> Whitening | None:
    """Learn the main components of all vectors; None if there are none.

    ``vector_col`` is an array of whole numbers (see ``fixed_point``).  NULL vectors are left out, and so
    are those whose length isn't the most frequent one (the greatest of several).  There are fewer
    components where the vectors vary in fewer directions.
    """
    vectors = vectors.select(F.col(vector_col).alias("vector")).where("vector is not null")
    lengths = vectors.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None or not common.size:
        return None
    n, vectors = common.n, vectors.where(F.size("vector") == common.size)
    sums = _sums(vectors, common.size)
    covariance = _covariance(vectors, n, sums, np.eye(common.size))
    variances, directions = contour.largest(covariance, components)
    projection = directions / np.sqrt(variances)
    error = 0.0
    if len(variances):
        error = float(np.abs(_covariance(vectors, n, sums, projection) - np.eye(len(variances))).max())
    return Whitening(n, sums, variances, projection, variances / max(np.trace(covariance), 1e-300), error)


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``id, deviation, whitened`` for every vector of the model's length; others are left out.

    ``whitened`` has one entry per component.  ``deviation`` is the sum over the dimensions of
    ``(n * entry - sum) ** 2``, an exact measure of how far a vector lies from the mean; NULL where it
    exceeds 64 bits.
    """
    size, id_type = len(model.sums), vectors.schema[id_col].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _matrix(batch.column(1), size)
            whitened = (entries - model.sums / model.n) @ model.projection
            away = model.n * entries - model.sums
            too_large = (away.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((away ** 2).sum(axis=1), mask=too_large), pa.array(list(whitened), pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(F.size("vector") == size)
    return rows.mapInArrow(project, f"id {id_type}, deviation long, whitened array<double>")
