"""Shards of equal bytes by a k-d tree over document metadata.

Each node of the tree is split along its widest dimension at the weighted median, until a
leaf holds the target bytes.  All nodes of a level are split together, and their medians come
from distributed sums, so no node's rows are ever sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.cuts import Cut, by_node, weighted_cuts
from roadmart.session import stored

_AXIS_BITS = 24
_KEY_BITS = 56


def _axis_key(axis: str) -> Column:
    """Order along an axis; equal places are ordered by the text's hash, so that copies stay together."""
    return F.shiftleft(F.col(axis), 32) + F.col("text_crc32")


def _goes_right(cuts: dict[int, Cut], ties: dict[int, Cut], key: Column) -> Column:
    """Whether a row lies past its node's cut; rows on the cut are told apart by their order number."""
    at = by_node(F.col("node"), {n: c.key for n, c in cuts.items()})
    tie = by_node(F.col("node"), {n: c.key for n, c in ties.items()})
    return (key > at) | ((key == at) & (F.col("order") > tie))


def _level(points: DataFrame, leaves: dict[int, int], axes: list[str]) -> tuple[Column, dict[int, int]]:
    """The node of each row one level down, and the leaves wanted below each of these nodes."""
    spread = [F.max(a).alias(f"high_{a}") for a in axes] + [F.min(a).alias(f"low_{a}") for a in axes]
    boxes = {r["node"]: r for r in points.groupBy("node").agg(F.sum("weight").alias("total"), *spread).collect()}
    split = {n: k for n, k in leaves.items() if k > 1 and n in boxes}
    widest = {n: max(range(len(axes)), key=lambda i: boxes[n][f"high_{axes[i]}"] - boxes[n][f"low_{axes[i]}"]) for n in split}
    axis = by_node(F.col("node"), widest)
    key = F.coalesce(*[F.when(axis == i, _axis_key(a)) for i, a in enumerate(axes)])
    keyed = points.withColumn("key", key)
    targets = {n: boxes[n]["total"] * (k // 2) // k for n, k in split.items()}
    cuts = weighted_cuts(keyed, targets, _KEY_BITS)
    on_cut = keyed.where(key == by_node(F.col("node"), {n: c.key for n, c in cuts.items()})).withColumn("key", F.col("order"))
    ties = weighted_cuts(on_cut, {n: targets[n] - c.before for n, c in cuts.items()}, _KEY_BITS)
    for n, tie in ties.items():  # the row on the cut goes where it leaves the smaller difference
        if 2 * (targets[n] - cuts[n].before - tie.before) < tie.on:
            tie.key -= 1
    right = F.coalesce(_goes_right(cuts, ties, key), F.lit(False))
    below = {2 * n: 1 for n in leaves if n not in split}  # single leaves, and nodes without rows
    below |= {2 * n: k // 2 for n, k in split.items()} | {2 * n + 1: k - k // 2 for n, k in split.items()}
    return F.col("node") * 2 + right.cast("int"), below


def place_of(category: Column) -> Column:
    """A place from 0 to 1 for each value of a category, so that it can be an axis; NULL is a value too."""
    return F.crc32(F.coalesce(category.cast("string"), F.lit("")).cast("binary")) / 2 ** 32


def place_of_size(size: Column) -> Column:
    """A place from 0 to 1 for a number of bytes, on a logarithmic scale."""
    return F.log2(size + 1) / 40


def k_d_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
               axes: dict[str, Column] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1; there are ``shards`` leaves, or as many as give
    ``target_bytes`` each.  ``axes`` name metadata dimensions as columns from 0 to 1 (``place_of``,
    ``place_of_size``); by default there is only the length.  Shards differ by about one document's size.
    Equal texts with equal metadata lie next to each other and share a shard unless a cut falls between them.  ``slot`` numbers a
    shard's documents from 0 without gaps.  A NULL text counts 1 byte and has the hash of an empty one;
    repeated rows are documents of their own; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    axes = axes or {"length": place_of_size(F.octet_length(text))}
    names = [f"axis_{name}" for name in axes]
    places = [F.least(F.greatest(F.coalesce(a, F.lit(0.0)) * 2 ** _AXIS_BITS, F.lit(0)), F.lit(2 ** (_AXIS_BITS - 1) * 2 - 1)
                      ).cast("long").alias(n) for n, a in zip(names, axes.values())]
    points = stored(docs.select(F.col(id_col).alias("doc_id"), size.alias("weight"),
                                F.crc32(text.cast("binary")).alias("text_crc32"), *places,
                                F.monotonically_increasing_id().alias("row")), "points")
    # Row numbers have 33 bits within a partition; these 56 bits keep them apart up to 8 million partitions.
    points = points.withColumn("order", F.col("row").bitwiseAND(2 ** _KEY_BITS - 1)).withColumn("node", F.lit(0))
    if shards is None:
        total = points.agg(F.sum("weight")).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    leaves = {0: shards}
    while max(leaves.values()) > 1:
        node, leaves = _level(points, leaves, names)
        points = stored(points.withColumn("node", node), "nodes")
    numbers = {node: k for k, node in enumerate(sorted(leaves))}
    placed = points.withColumn("shard", by_node(F.col("node"), numbers).cast("int")).withColumn("part", F.shiftright("row", 33))
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return placed.withColumn("within", within).join(first, ["shard", "part"]).select(
        "doc_id", F.col("weight").alias("size"), "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"))
