"""Count tokens without making ids: once for each distinct pre-token, times its frequency.

Texts are cut into the units that a byte-level tokenizer handles separately.  The library
counts each distinct unit of the corpus once.  Each document then needs only its unit
frequencies: the most common units' counts go to every task, the others meet theirs in a join.
"""

from __future__ import annotations

import functools
from collections import Counter

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadmart.llm.text_units import units
from roadmart.session import stored

#: Units whose counts are sent to every task, of at most _SHORT characters each.
COMMON_UNITS = 200_000
_SHORT = 40
_FLUSH = 400_000
_ROWS = 20_000  # units in a batch
_TEXTS = 1000  # texts whose frequencies are held at once


def _frequencies(text: str | None) -> Counter:
    """How often each unit occurs; all but the first have their space."""
    if not text:
        return Counter()
    first, *others = units(text)
    found = Counter(others)
    found = Counter({" " + unit: times for unit, times in found.items()})
    found[first] += 1
    return found


def _unit_frequencies(docs: DataFrame) -> DataFrame:
    """``unit, times`` over all documents."""
    def emptied(seen):
        while seen:  # each unit is released as it is sent
            yield pd.DataFrame([seen.popitem() for _ in range(min(len(seen), _ROWS))], columns=["unit", "times"])

    def run(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(_frequencies(text))
                if len(seen) > _FLUSH:
                    yield from emptied(seen)
        yield from emptied(seen)

    return docs.mapInPandas(run, "unit string, times long").groupBy("unit").agg(F.sum("times").alias("times"))


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _with_tokens(frequencies: DataFrame, name: str) -> DataFrame:
    """The units with ``tokens``, how many the library makes of each."""
    def run(batches):
        tokenizer = _tokenizer(SparkFiles.get(name))
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch["unit"].tolist(), add_special_tokens=False)
            yield batch.assign(tokens=[len(x) for x in found])

    return frequencies.mapInPandas(run, "unit string, times long, tokens long")


def _common_units(counted: DataFrame) -> DataFrame:
    """``unit, tokens`` of the most frequent short units, at most ``COMMON_UNITS``.

    The least frequency comes from a histogram with steps of about a tenth, so nothing is sorted or gathered.
    """
    short = counted.where(F.length("unit") <= _SHORT).withColumn("step", F.floor(F.log2("times") * 8))
    least, units_above = None, 0
    for step, n in sorted(short.groupBy("step").agg(F.count(F.lit(1))).collect(), reverse=True):
        units_above += n
        if units_above > COMMON_UNITS:
            break
        least = step
    return short.where(F.lit(False) if least is None else F.col("step") >= least).select("unit", "tokens")


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each whole text.

    The tokenizer is a byte-level BPE of the ``tokenizers`` library that adds no prefix space; its special
    strings inside texts count as it handles them, and none are added.  NULL counts as empty, with 0 of
    both.  Repeated rows give equal results.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rstrip("/").rsplit("/", 1)[-1]
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counted = stored(_with_tokens(_unit_frequencies(docs.select("text")), name), "units")
    common = _common_units(counted).toArrow().to_pandas()
    tokens = docs.sparkSession.sparkContext.broadcast(dict(zip(common["unit"], common["tokens"].tolist())))

    def run(batches):
        known = tokens.value
        for batch in (whole[at:at + _TEXTS] for whole in batches for at in range(0, len(whole), _TEXTS)):
            sums, others = [], []
            for text in batch["text"]:
                frequencies = _frequencies(text)
                sums.append(sum(known[unit] * times for unit, times in frequencies.items() if unit in known))
                others.append([(unit, times) for unit, times in frequencies.items() if unit not in known])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "known": sums, "others": others})

    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    per_doc = stored(sized.mapInPandas(run, "doc_id long, n_bytes long, known long, others array<struct<unit:string,times:long>>")
                     .withColumn("row", F.monotonically_increasing_id()), "unit-frequencies")
    rest = (per_doc.select("row", F.inline("others")).join(counted.select("unit", "tokens"), "unit")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("rest")))
    return per_doc.select("row", "doc_id", "n_bytes", "known").join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))
