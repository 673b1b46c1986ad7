"""The corpus jobs: each applies one operator to the tables of a folder, with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm import (byte_bpe, decontamination, importance_resampling, language_id, line_dedup, mixing, near_dedup,
                          phrases, quality_rules, sharding, token_counts, token_files, whitening)
from roadmart.session import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of each document: 3-word shingle sets that share 85 % or more."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), shingle_words=3, percent=85)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the words and benchmark items found in it as windows of 10 words."""
    return decontamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of each document's byte-level BPE ids and of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines cut that five or more sources share."""
    return line_dedup.remove_shared_lines(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of equal bytes, each of few sources, languages and lengths."""
    axes = {"source": sharding.place_of(F.col("source")), "language": sharding.place_of(F.col("lang")),
            "length": sharding.place_of_size(F.coalesce(F.octet_length("text"), F.lit(0)))}
    return sharding.k_d_shards(_table(spark, root, "documents"), shards=16, axes=axes).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by a model that never sees a fifth of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", language_id.held_out("doc_id").alias("held_out"))
    model = language_id.fit(docs.where("doc_id is not null and not held_out"))
    return language_id.identify(docs.drop("lang"), model)


def documents_like_target(spark: SparkSession, root: str) -> DataFrame:
    """Which documents an importance resampling towards good, harmless text keeps."""
    return importance_resampling.select_like_target(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of each document, and whether they are those of a normal text."""
    return quality_rules.flag_anomalies(_table(spark, root, "documents"), _table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts.count_tokens(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as equal-length sequences, and read them back by document."""
    folder = work_dir(spark, "sequences")
    files = token_files.write_sequences(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), folder)
    return token_files.read_token_documents(files, folder)


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, of phrases that occur 100 times or more."""
    return phrases.collocations(_table(spark, root, "documents"), min_count=100, longest=5, top=2000)


def documents_in_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document gives to a mix half as large again as the documents, with its sources weighted."""
    copies = mixing.document_copies(_table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the eight main components of all, scaled to variance 1: one row per component."""
    vectors = _table(spark, root, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding")).alias("vector"))
    model = whitening.fit(vectors, components=8)
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (whitening.whiten(vectors, model)
            .select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("*", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
            .select(*columns))
