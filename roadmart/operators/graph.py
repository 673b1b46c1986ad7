"""Connected components of an undirected graph held as an edge DataFrame.

Two star steps alternate.  The large-star step links every neighbour that is
larger than a node to the smallest node of the neighbourhood; the small-star step
does the same for the smaller neighbours.  Each keeps the components as they are
and shortens the paths in them, so that also a chain with shuffled names ends as
stars around its smallest node within a number of rounds that is logarithmic in
its length.  Every round's edges are stored in the shared checkpoint folder, which
cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.session import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of the edges; the component is its smallest node.

    Edges with a NULL end are ignored; a node that is only linked to itself is its
    own component.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    pairs = stored(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    alone = pairs.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    links, before = pairs.where("u <> v"), None
    while (now := _digest(links)) != before:
        before = now
        links = stored(_small_star(_large_star(links)), "edges")
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    found = stars.unionByName(centres)
    return found.unionByName(alone.join(found, "node", "left_anti"))


def _digest(links: DataFrame) -> tuple:
    """The number of links and an order-free hash of them: equal for equal link sets."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour larger than a node, linked to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours, linked to the smallest of these neighbours."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    rest = links.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return smallest.select("u", F.col("m").alias("v")).unionByName(rest).distinct()
