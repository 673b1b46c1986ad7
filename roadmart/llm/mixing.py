"""Mix the documents of several sources to target weights by systematic sampling.

A source's documents stand in a row, ordered by size.  Each is expected to occur as often as the
source's target over its size, and the running sum of these expectations, moved by one random
offset, tells how often it does: once for each whole number that the sum passes at the document.
Since neighbours have similar sizes, the words taken miss the target by less than the source's
longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.operators.relational import bounded_broadcast, surrogate_key
from roadmart.session import stored


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` with ``target``: the words that each of them gives to the mix.

    The weights go to the sources in the order of their names (code points, NULL last) and repeat.
    Together the targets are ``share`` times all sizes; none exceeds ``most`` times its source's
    size, and what is above goes to the others by weight until no target is too large.
    """
    order = [F.col("source").asc_nulls_last()]
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int") + 1)
    sources = surrogate_key(sources, "place", order, key_type="long").withColumn("weight", weight).drop("place")
    limit = F.col("source_size") * F.lit(float(most))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, n_full = 0.0, -1
    while True:
        full = limit <= F.col("weight") * level
        now_full, taken, weight_left = sources.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if now_full == n_full or not weight_left:
            break
        n_full, level = now_full, (total - taken) / weight_left
    return sources.withColumn("target", F.least(limit, F.col("weight") * level) if weight_left else limit)


def document_copies(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 0,
                    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` counts words, ``target`` is the source's (see ``share_out``) and ``copies`` says how often
    the document occurs in the mix.  The same rows and ``seed`` give the same copies however the rows are
    partitioned.  Texts that are NULL or have no words have size 0 and take nothing from the target;
    documents without a source are one source.  Rows that share an id are placed apart, by their text.
    """
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               F.xxhash64(text_col).alias("text_key"), n_words(F.col(text_col)).alias("size")), "sizes")
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), "doc_id", "text_key")]
    placed = surrogate_key(sized, "place", order, key_type="long")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first"))
    targets = bounded_broadcast(stored(share_out(sources, weights, share, most), "targets")).withColumnRenamed("source", "_of")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    before = F.col("place") - F.col("first")
    copies = F.floor((before + 1) * rate + offset) - F.floor(before * rate + offset)
    return placed.join(targets, F.col("source").eqNullSafe(F.col("_of")), "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mix itself: ``doc_id, source, copy``, one row for each time a document occurs, numbered from 1."""
    copies = document_copies(docs, weights, **options).where("copies > 0")
    return copies.select("doc_id", "source", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
