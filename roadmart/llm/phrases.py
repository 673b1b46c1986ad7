"""Mine collocations: phrases whose words occur together far more often than apart.

Texts become sequences of word ids once.  Phrases are then counted length by length in counting
quotient filters, one for each task, which merge by quotient.  A phrase can only be frequent if
both phrases that are one word shorter are, so each length looks only where the one before found
frequent phrases.  It knows these from a bit map of fixed size; when that fills up, more phrases
are counted than needed, but none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.llm.quotient_filter import Filter, Packing
from roadmart.operators.relational import bounded_broadcast, surrogate_key, top_n_per_group
from roadmart.session import stored

_BLOCK = 2 << 20  # bytes of text that share one list of words
_SLICE = 1 << 18  # words whose phrases are counted at once
_HELD = 1 << 19  # distinct phrases that a task may hold before it hands them on
_MAP_BITS = 26  # the bit map of frequent phrases takes 8 MB

_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1  # between words
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2  # between pieces
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32


def _stored(numbers: np.ndarray) -> bytes:
    """Small 32-bit numbers as one plane per byte: those of zeros take no space once compressed."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _read(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _numbered(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """The words of a text as places (from 1) in the list of its distinct words, with 0 between pieces, and that list."""
    data = np.frombuffer(text, np.uint8)
    kind = _KIND[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts))
    letters = _FOLDED[data[inside[1:-1]]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    words = words.dictionary_encode()
    piece = np.cumsum(kind == 2)[starts]
    place = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    out = np.zeros(place[-1] + 1 if len(place) else 0, np.int32)
    out[place] = words.indices.to_numpy() + 1
    return out, words.dictionary.cast(pa.binary())


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts of one language: their words by place in a list, the list, and how often each word occurs."""
    waiting: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    block = TaskContext.get().partitionId() << 32

    def encode(lang: str) -> pa.RecordBatch:
        nonlocal block
        block += 1
        places, words = _numbered(b"\n".join(waiting.pop(lang)))
        counts = np.bincount(places, minlength=len(words) + 1)[1:]
        size.pop(lang)
        return pa.RecordBatch.from_pydict({"block": [block], "lang": [lang], "places": [_stored(places)],
                                           "words": pa.ListArray.from_arrays([0, len(words)], words),
                                           "counts": pa.ListArray.from_arrays([0, len(words)], counts)})

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            waiting.setdefault(lang, []).append(text.as_py())
            size[lang] = size.get(lang, 0) + len(waiting[lang][-1])
            if size[lang] >= _BLOCK:
                yield encode(lang)
    for lang in list(waiting):
        yield encode(lang)


def _to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace places by word ids; 0 stands for words without one and between pieces."""
    for batch in batches:
        out = []
        for places, known in zip(batch.column("places").to_pylist(), batch.column("known")):
            places = _read(places)
            ids = np.zeros(places.max(initial=0) + 1, np.int32)
            at, word_id = known.values.flatten()
            ids[at.to_numpy() + 1] = word_id.to_numpy()
            found = ids[places]
            gap = found == 0
            out.append(_stored(found[~(gap & np.append(False, gap[:-1]))]))
        yield pa.RecordBatch.from_pydict({"ids": pa.array(out, pa.binary())})


def _word_sequences(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The texts as ``ids``, the frequent words as ``lang, word, n, word_id``, and all words of each language as ``lang, n``."""
    blocks = stored(docs.mapInArrow(_to_blocks, "block long, lang string, places binary, words array<binary>, counts array<long>"),
                    "blocks")
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry")).select(
        "block", "lang", "at", F.col("entry.words").cast("string").alias("word"), F.col("entry.counts").alias("n"))
    counted = listed.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = stored(surrogate_key(counted.where(F.col("n") >= min_count), "word_id", [F.col("lang"), F.col("word")]), "words")
    totals = blocks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    pair = F.when(F.col("word_id").isNotNull(), F.struct("at", "word_id"))
    known = (listed.join(words.select("lang", "word", "word_id"), ["lang", "word"], "left")
             .groupBy("block").agg(F.collect_list(pair).alias("known")))
    ids = blocks.select("block", "places").join(known, "block").select("places", "known").mapInArrow(_to_ids, "ids binary")
    return stored(ids, "sequences"), words, totals.groupBy("lang").agg(F.sum("n").alias("n"))


def _frequent(ids: DataFrame, packing: Packing, min_count: int, bits: int, shorter: np.ndarray | None) -> tuple[DataFrame, np.ndarray]:
    """Sequences of the packing's length that occur ``min_count`` times as ``ids, a``, and the bit map of their keys.

    ``bits`` is the size of a quotient, and ``shorter`` the bit map of the frequent sequences with one id less.
    """
    length, part_packing = packing.length, Packing(packing.length - 1, packing.id_bits)
    known = ids.sparkSession.sparkContext.broadcast(shorter)

    def windows(row: np.ndarray) -> Filter:
        """The phrases that begin in the first ``_SLICE`` words of ``row``."""
        places = np.lib.stride_tricks.sliding_window_view(np.append(row, np.zeros(length, np.int32)), length)[:_SLICE + 1]
        wanted = places.all(axis=1)
        if known.value is not None:
            mark = (part_packing.keys(places[:, :-1])[0] >> np.uint64(part_packing.bits - _MAP_BITS)).astype(np.int64)
            likely = (known.value[mark >> 3] >> (mark & 7).astype(np.uint8) & 1).astype(bool)
            wanted[:-1] &= likely[:-1] & likely[1:]
        places = places[:_SLICE][wanted[:_SLICE]]
        return Filter(*packing.keys(places), np.ones(len(places), np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hand_on(counted: Filter) -> pa.RecordBatch:
            runs = list(counted.runs(packing, bits))
            return pa.RecordBatch.from_arrays([pa.array([q for q, _ in runs], pa.int64()), pa.array([r for _, r in runs], pa.binary())],
                                              ["quotient", "run"])

        held: list[Filter] = []
        for batch in batches:
            for row in batch.column(0):
                row = _read(row.as_py())
                for start in range(0, len(row), _SLICE):
                    held.append(windows(row[start:start + _SLICE + length - 1]))
                    if sum(len(f.key) for f in held) > 2 * _HELD:
                        held = [Filter.merged(held)]
                        if len(held[0].key) > _HELD:
                            yield hand_on(held.pop())
        if held:
            yield hand_on(Filter.merged(held))

    def merge(key: tuple, runs: pa.Table) -> pa.Table:
        quotient = key[0].as_py()
        merged = Filter.merged([Filter.of_run(run.as_py(), quotient, packing, bits) for run in runs["run"]])
        often = merged.count >= min_count
        found = merged.key[often]
        part = np.zeros(1 << _MAP_BITS - bits, np.uint8)
        part[(found >> np.uint64(packing.bits - _MAP_BITS) & np.uint64(len(part) - 1)).astype(np.int64)] = 1
        return pa.table({
            "ids": pa.array([*packing.sequences(found, merged.others[often]), None], pa.list_(pa.int64())),
            "a": pa.array([*merged.count[often], None], pa.int64()), "quotient": [quotient] * (len(found) + 1),
            "marks": pa.array([None] * len(found) + [np.packbits(part, bitorder="little").tobytes()], pa.binary())})

    found = stored(ids.mapInArrow(count, "quotient long, run binary").groupBy("quotient").applyInArrow(
        merge, "ids array<long>, a long, quotient long, marks binary"), "phrases")
    marked = np.zeros(1 << _MAP_BITS - 3, np.uint8)
    width = len(marked) >> bits
    for quotient, part in found.where("marks is not null").select("quotient", "marks").collect():
        marked[quotient * width:(quotient + 1) * width] = np.frombuffer(part, np.uint8)
    return found.where("ids is not null").select("ids", "a"), marked


def frequent_phrases(docs: DataFrame, min_count: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Words and phrases that occur ``min_count`` times in a language, and each language's number of words.

    ``docs`` has ``lang`` and the bytes of ``text``.  The phrases are ``lang, words, phrase, a``.
    """
    ids, words, totals = _word_sequences(docs, min_count)
    n_all = totals.agg(F.sum("n")).first()[0] or 0
    # Some two million entries a run, so that a run fits into a task.
    bits = min(max((n_all >> 21).bit_length(), 8), _MAP_BITS - 3)
    id_bits = max(words.count().bit_length(), 1)
    marks, found = None, []
    for length in range(2, longest + 1):
        phrases, marks = _frequent(ids, Packing(length, id_bits), min_count, bits, marks)
        found.append(phrases)
    spelled = (reduce(DataFrame.unionByName, found).select("a", F.col("ids").alias("key"), F.posexplode("ids").alias("at", "word_id"))
               .join(words.select("word_id", "lang", "word"), "word_id").groupBy("key")
               .agg(F.first("lang").alias("lang"), F.first("a").alias("a"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("placed"))
               .select("lang", F.col("placed.word").alias("words"), "a"))
    single = words.select("lang", F.array("word").alias("words"), F.col("n").alias("a"))
    return stored(single.unionByName(spelled).withColumn("phrase", F.array_join("words", " ")), "phrases"), totals


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A text is cut into pieces at punctuation and line ends, and these into words at spaces and tabs; A-Z
    count as a-z.  A phrase is 2 to ``longest`` words of a piece that occur there ``min_count`` times or
    more, ``a`` in all.  Cut in two, its parts occur ``l`` and ``r`` times; were they independent among the
    ``n`` words of the language, the phrase would be rarer by the factor ``a * n / (l * r)``.  ``score`` is
    1000 times that, rounded down, at the cut where it is lowest (the first of equal ones).  A phrase that
    occurs only inside a longer one is left out.  NULL texts are empty; a NULL language is ``und``.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    known, totals = frequent_phrases(docs, min_count, longest)
    phrases = known.where(F.size("words") > 1)

    def count_of(part: str, name: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))

    def exact(column: str):
        return F.col(column).cast("decimal(19,0)")

    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"))
    score = F.call_function("div", exact("a") * 1000 * exact("n"), exact("l") * exact("r"))
    scored = (cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .join(bounded_broadcast(totals), "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")))

    shorter = F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))
    inside = (phrases.where(F.size("words") > 2).select("lang", "a", F.explode(shorter).alias("part"))
              .select("lang", F.array_join("part", " ").alias("phrase"), "a").distinct())
    kept = scored.join(inside, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
    ranked = top_n_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
