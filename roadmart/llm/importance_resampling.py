"""Select the part of a corpus that reads like its good documents, by importance resampling.

Texts are sequences of hashed n-grams of words and marks.  One generative model gives how
likely a text is as target text, another how likely it is in the raw corpus; the latter is a
mixture of the kinds of text that labels tell apart.  Their ratio is the importance weight, and
adding Gumbel noise to its logarithm and keeping the k largest sums draws k documents without
replacement in proportion to the weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.cuts import weighted_cuts
from roadmart.llm.words import mix, span_hashes
from roadmart.operators.relational import bounded_broadcast
from roadmart.session import stored

BUCKETS = 1 << 18
RANGE = 1 << 12
UNLABELLED = ""
_KIND = np.full(256, 3, np.uint8)  # of a byte: 0 white space, 1 letter, 2 digit, 3 mark
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2
_AGAIN = np.uint64(0xA9A19)


def ngrams(text: str | None) -> np.ndarray:
    """The buckets of a text's tokens and token pairs; a token that repeats the last one is a pair of its own kind."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    kinds = np.concatenate([[0], _KIND[data], [0]])
    edges = np.flatnonzero(kinds[1:] != kinds[:-1])
    starts, ends = edges[:-1], edges[1:]
    solid = kinds[starts + 1] > 0
    tokens = span_hashes(data, starts[solid], ends[solid])
    pairs = np.where(tokens[1:] == tokens[:-1], _AGAIN, mix(tokens[1:] * np.uint64(3) + tokens[:-1]))
    return (np.concatenate([tokens, mix(pairs)]) >> np.uint64(46)).astype(np.int64)


def _counts(docs: DataFrame) -> DataFrame:
    """``lang, kind, part, grams``: how often each n-gram occurs, and in how many documents.

    ``grams`` packs both counts of ``RANGE`` buckets into one array, so that few rows are dealt out; ``met`` and
    ``held`` are their sums.  Part -1 has the number of documents.  Tasks hand on only the n-grams that they met.
    """
    def tables(seen):
        while seen:
            (lang, kind), (size, counts) = seen.popitem()
            parts = [_packed(np.array([[size], [size]]))]
            parts += [_packed(counts[:, at:at + RANGE]) for at in range(0, BUCKETS, RANGE)]
            yield pd.DataFrame({"lang": lang, "kind": kind, "part": range(-1, len(parts) - 1), "grams": parts})

    def run(batches):
        seen: dict[tuple, tuple] = {}
        for batch in batches:
            for lang, kind, text in zip(batch["lang"], batch["kind"], batch["text"]):
                if (lang, kind) not in seen:
                    if len(seen) == 50:  # 2 MB each
                        yield from tables(seen)
                    seen[lang, kind] = [0, np.zeros((2, BUCKETS), np.uint32)]
                own = seen[lang, kind]
                found, times = np.unique(ngrams(text), return_counts=True)
                own[1][0, found] += times.astype(np.uint32)
                own[1][1, found] += 1
                own[0] += 1
        yield from tables(seen)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((2, RANGE if rows["part"].iloc[0] >= 0 else 1))
        for grams in rows["grams"]:
            places, counts = _unpacked(grams)
            total[:, places] += counts
        total = total.astype(np.float32)
        held = _of_others(total[1]) if rows["kind"].iloc[0] == UNLABELLED else total[1]
        return rows.head(1).assign(grams=[total.tobytes()], met=total[0].sum(dtype=float), held=held.sum(dtype=float))

    schema = "lang string, kind string, part int, grams binary"
    return docs.mapInPandas(run, schema).groupBy("lang", "kind", "part").applyInPandas(add, schema + ", met double, held double")


def _packed(counts: np.ndarray) -> bytes:
    """The places where something was counted, and the counts there."""
    places = np.flatnonzero(counts[0])
    return places.astype(np.uint16).tobytes() + counts[:, places].astype(np.uint32).tobytes()


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(packed) // 10
    return np.frombuffer(packed, np.uint16, n), np.frombuffer(packed[2 * n:], np.uint32).reshape(2, n)


def _of_others(unlabelled: np.ndarray) -> np.ndarray:
    """The numbers of unlabelled documents that hold each n-gram, without the one that is judged."""
    return np.maximum(unlabelled - 1, 0)


def _surplus(unlabelled: np.ndarray, labelled: np.ndarray, of_docs: float, of_grams: float, prior: float, doubt: float = 7.0) -> np.ndarray:
    """Log-ratios of the n-grams in unlabelled text to those in labelled text, from the numbers of documents that hold them.

    Both are mostly the same sorts of text, and chance differences would add up over a long text.  So each ratio
    is multiplied by the probability that the frequencies differ by more than a factor of 2, whose log-odds are
    ``-doubt`` before anything is counted.  A text that is judged holds its n-grams itself, which proves nothing,
    so one unlabelled document less is counted.  The share of unlabelled text lies between that of the documents,
    ``of_docs``, which holds for frequent n-grams, and that of all n-grams in them, ``of_grams``, which holds for
    rare ones.
    """
    unlabelled = _of_others(unlabelled)
    both = unlabelled + labelled
    low, high = sorted((of_docs, of_grams))
    found = unlabelled / np.maximum(both, 1)
    share, alike = np.clip(found, low, high), np.clip(found, low / (2 - low), 2 * high / (1 + high))
    ratio, log_odds = np.zeros(len(both)), -doubt - np.log(both + 1) / 2
    for held, by_chance, if_alike, sign in ((unlabelled, share, alike, 1), (labelled, 1 - share, 1 - alike, -1)):
        ratio += sign * np.log((held + prior) / (both * by_chance + prior))
        log_odds += held * np.log(np.maximum(held, 1) / np.where(held > 0, both * if_alike, 1))
    return ratio / (1 + np.exp(-np.clip(log_odds, -50, 50)))


def log_ratios(counts: DataFrame, target: str, prior: float = 3.0) -> dict[str, tuple[np.ndarray, np.ndarray, int]]:
    """By language: the log share of each kind of text in the corpus, its log-likelihood ratios, and the target's place.

    The ratios are to labelled text as a whole.  For a labelled kind they are what it has of an n-gram over what it
    would have by chance, where ``prior`` occurrences as expected are added to damp rare n-grams.  Unlabelled
    text is a kind of its own, so that what is frequent in the corpus but was never labelled is no target text.
    Tasks work the ratios out by ranges of buckets; only these reach the driver.
    """
    counts = stored(counts, "ngrams")
    of_grams = F.col("part") >= 0
    sums: dict[str, dict[str, tuple]] = {}
    for lang, kind, *totals in counts.groupBy("lang", "kind").agg(
            F.sum(F.when(~of_grams, F.col("met"))), F.sum(F.when(of_grams, F.col("met"))), F.sum(F.when(of_grams, F.col("held")))).collect():
        sums.setdefault(lang, {})[kind] = tuple(totals)
    sums = {lang: {UNLABELLED: (0.0, 0.0, 0.0)} | own for lang, own in sums.items() if target in own}

    def of_range(rows: pd.DataFrame) -> pd.DataFrame:
        own = sums[rows["lang"].iloc[0]]
        tables = {kind: np.frombuffer(grams, np.float32).reshape(2, RANGE).astype(float) for kind, grams in zip(rows["kind"], rows["grams"])}
        unlabelled = tables.pop(UNLABELLED, np.zeros((2, RANGE)))
        kinds = sorted(tables)
        table, met = np.stack([tables[kind][0] for kind in kinds]), np.array([[own[kind][1]] for kind in kinds])
        expected = met * table.sum(axis=0) / max(met.sum(), 1)
        docs, _, held = np.array(list(own.values())).sum(axis=0)
        rest = _surplus(unlabelled[1], sum(tables[kind][1] for kind in kinds), own[UNLABELLED][0] / docs, own[UNLABELLED][2] / max(held, 1), prior)
        ratios = np.vstack([np.log((table + prior) / (expected + prior)), rest])
        return rows.head(1)[["lang", "part"]].assign(ratios=[ratios.astype(np.float32).tobytes()])

    models = {}
    for lang, own in sums.items():
        kinds = [*sorted(own.keys() - {UNLABELLED}), UNLABELLED]
        docs = np.array([own[kind][0] for kind in kinds])
        models[lang] = (np.log(np.maximum(docs, 1e-300) / docs.sum()), np.empty((len(kinds), BUCKETS), np.float32), kinds.index(target))
    ranges = counts.where(of_grams & F.col("lang").isin(list(models))).groupBy("lang", "part").applyInPandas(
        of_range, "lang string, part int, ratios binary")
    for lang, part, ratios in ranges.collect():
        models[lang][1][:, part * RANGE:(part + 1) * RANGE] = np.frombuffer(ratios, np.float32).reshape(-1, RANGE)
    return models


def importance(docs: DataFrame, labels: DataFrame, kind: Column, target: str) -> DataFrame:
    """``docs`` with ``log_weight``, the log-ratio of its likelihood as target text and as raw text.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, and ``kind`` names the kind of
    text from its columns.  The weight is 0 where nothing is labelled in a document's language or it has no text.
    """
    lang = F.coalesce("lang", F.lit(""))
    kinds = labels.select("doc_id", kind.alias("kind")).where("kind is not null").dropDuplicates(["doc_id"])
    corpus = docs.select("doc_id", "text", lang.alias("lang")).join(bounded_broadcast(kinds), "doc_id", "left")
    counts = _counts(corpus.select("lang", F.coalesce("kind", F.lit(UNLABELLED)).alias("kind"), "text"))
    models = docs.sparkSession.sparkContext.broadcast(log_ratios(counts, target))

    def weight(lang: str | None, text: str | None) -> float:
        if (lang or "") not in models.value or not text:
            return 0.0
        shares, ratios, place = models.value[lang or ""]
        likely = ratios[:, ngrams(text)].sum(axis=1, dtype=float)
        return float(likely[place] - np.logaddexp.reduce(shares + likely))

    def run(batches):
        for whole in batches:
            for row in range(0, whole.num_rows, 1000):  # texts of one slice at a time are copied
                batch = whole.slice(row, 1000)
                weights = [weight(*pair) for pair in zip(batch["lang"].to_pylist(), batch["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights, pa.float64())], [*batch.schema.names, "log_weight"])

    docs = docs.drop("log_weight")
    return docs.mapInArrow(run, docs.withColumn("log_weight", F.lit(0.0)).schema)


def resample(weighted: DataFrame, size: int, id_col: str = "doc_id", noise: float = 1.0, seed: int = 17) -> DataFrame:
    """``weighted`` with ``kept``: true for the ``size`` rows with the largest ``log_weight`` plus Gumbel noise.

    ``noise`` scales the Gumbel variable: 1 samples in proportion to the weights, less prefers the
    heaviest.  The noise is a hash of the id and the weight, so a run can be repeated; equal rows stay together.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), "log_weight"), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    key = F.col("log_weight") - noise * F.log(-F.log(uniform))
    rank = (F.least(F.greatest(key, F.lit(-1e6)), F.lit(1e6)) * 1e9).cast("long") + (1 << 50)
    rows = weighted.select(F.lit(0).alias("node"), rank.alias("key"), F.lit(1).alias("weight"))
    total = rows.count()
    cut = weighted_cuts(rows, {0: total - size}).get(0) if 0 < size < total else None
    kept = F.lit(size > 0) if cut is None else rank >= cut.key
    return weighted.withColumn("kept", kept)


def select_like_target(docs: DataFrame, labels: DataFrame, *others: str) -> DataFrame:
    """``doc_id, log_weight, kept`` for every row of ``docs``; kept documents read like good, harmless ones.

    The columns of ``docs`` that ``others`` names come along.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (each 0, 1 or NULL).  As many documents are drawn as are
    likelier target text than not.  Documents without text, and those in a language without labelled target
    text, have weight 1 and are kept.  Repeated rows give equal results.  The draw has a tenth of the noise of one
    in proportion to the weights, which would trade clean documents for poor ones near the limit.
    """
    kind = F.concat(F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor"),
                    F.when(F.coalesce("toxic", F.lit(0)) == 1, " toxic").otherwise(""))
    weighted = stored(importance(docs.select("doc_id", "text", "lang", *others), labels, kind, "good").drop("text", "lang"), "weights")
    likely = weighted.where("log_weight >= -0.5").count()
    return resample(weighted, likely, noise=0.1)
