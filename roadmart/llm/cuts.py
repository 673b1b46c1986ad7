"""Exact cut points of ordered keys by weight, found by counting in ever finer bins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEP = 14  # bits a pass: at most 16,384 sums for each node reach the driver


@dataclass
class Cut:
    """The key at which a node's running weight passes the target; the weight before it and on it."""

    key: int
    before: int
    on: int


def by_node(node: Column, values: dict[int, int]) -> Column:
    """The value of each row's node; NULL for other nodes."""
    out = F.lit(None).cast("long")
    for key, value in values.items():
        out = F.when(node == key, F.lit(value).cast("long")).otherwise(out)
    return out


def weighted_cuts(rows: DataFrame, targets: dict[int, int], bits: int = 56) -> dict[int, Cut]:
    """For each node of ``targets``, the first key whose running weight exceeds the target.

    ``rows`` has ``node``, ``key`` (0 up to 2 ** ``bits``) and ``weight``.  If the whole weight
    does not exceed the target, it is the node's last key.  Nodes without rows are left out.
    """
    found = {node: Cut(0, 0, 0) for node in targets}
    for shift in range(bits - _STEP, -_STEP, -_STEP):
        within = F.shiftright("key", shift + _STEP) == by_node(F.col("node"), {n: c.key for n, c in found.items()})
        sums = (rows.where(within).groupBy("node", F.shiftright("key", shift).alias("bin"))
                .agg(F.sum("weight").alias("weight")).orderBy("node", "bin").collect())
        for node in list(found):
            bins = [(b, w) for n, b, w in sums if n == node]
            if not bins:
                del found[node]
                continue
            before = found[node].before
            for key, weight in bins:
                found[node] = Cut(key, before, weight)
                if before + weight > targets[node]:
                    break
                before += weight
    return found
