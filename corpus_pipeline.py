"""From raw documents to token ids: select, clean, deduplicate, decontaminate, encode.

Each stage takes the documents that the stage before kept and returns documents with the same
columns; the last one returns their token ids.  Between stages the documents are written as
Parquet to the shared checkpoint folder, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm import byte_bpe, decontamination, importance_resampling, line_dedup, near_dedup
from roadmart.session import stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a hash that tells rows apart that share an id or have none."""
    return docs.withColumn("row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text", "lang"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``row`` is not among the rejected ones."""
    return docs.join(rejected.select("row").distinct(), "row", "left_anti").drop("row")


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that read like good, harmless ones."""
    docs = _with_row(docs)
    chosen = importance_resampling.select_like_target(docs, _table(spark, root, "labels"), "row")
    return _without(docs, chosen.where("not kept"))


def cut_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that many sources share; a document of which nothing is left goes."""
    cleaned = line_dedup.remove_shared_lines(docs).where("n_lines_removed = 0 or trim(text) <> ''")
    length = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest id, and one of repeated rows."""
    docs = _with_row(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "row")
    groups = near_dedup.near_duplicates(docs.select(order.alias("place"), "text"), "place")
    return _without(docs, groups.where("not kept").select("doc_id.row")).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    docs = _with_row(docs)
    hits = decontamination.benchmark_hits(docs, _table(spark, root, "benchmark"), id_col="row")
    return _without(docs, hits.where("contaminated").select(F.col("doc_id").alias("row")))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks)
    return byte_bpe.decode(encoded, ranks).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", cut_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = _table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "corpus")
    return STAGES[-1][1](spark, docs, root)
