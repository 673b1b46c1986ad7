"""Language identification by sparse multinomial logistic regression on character n-grams.

A text's features are its hashed 1- to 3-character n-grams, weighted by TF-IDF with document
frequencies from all training texts.  The weights are learned by follow-the-regularised-leader
with an elastic net, which leaves most of them at exactly 0, and a temperature fitted on
texts kept out of the learning makes the probabilities honest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.words import mix

BUCKETS = 1 << 16
_LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's 1- to 3-character n-grams, and how often each occurs."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    total = np.zeros(BUCKETS, np.int64)
    grams = np.zeros(len(chars), np.uint64)
    for size in range(1, 4):
        grams = grams[: max(0, len(chars) - size + 1)] * np.uint64(0x1F1F1F1F1F1F1F) + chars[size - 1:]
        total += np.bincount((mix(grams + np.uint64(size)) >> np.uint64(48)).astype(np.int64), minlength=BUCKETS)
    buckets = np.flatnonzero(total)
    return buckets, total[buckets]


@dataclass
class LanguageModel:
    """Weights by bucket and language over TF-IDF features, and the temperature of the scores."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[buckets]
        return values / max(np.sqrt(values @ values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without a letter."""
        if not self.languages or not text or not _LETTER.search(text):
            return "und", 0.0
        buckets, counts = ngram_counts(text)
        chance = _softmax(self.features(buckets, counts) @ self.weights[buckets] / self.temperature)
        return self.languages[int(chance.argmax())], float(chance.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_regularised_leader(model: LanguageModel, rows: list, labels: np.ndarray, passes: int = 3,
                                  rate: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> None:
    """Learn ``model.weights`` from ``(buckets, features)`` rows, one text at a time."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def weights(z, n):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / rate + l2)

    for _ in range(passes):
        for (buckets, x), label in zip(rows, labels):
            w = weights(z[buckets], n[buckets])
            wrong = _softmax(x @ w)
            wrong[label] -= 1
            g = x[:, None] * wrong
            seen = n[buckets]
            z[buckets] += g - (np.sqrt(seen + g * g) - np.sqrt(seen)) / rate * w
            n[buckets] = seen + g * g
    model.weights = weights(z, n)


def training_sample(texts: DataFrame, max_rows: int, least: int = 20) -> pd.DataFrame:
    """About ``max_rows`` distinct texts with their ``lang``, in random order, chosen by a hash of the text.

    Half of them are dealt equally to the languages and half by each one's number of distinct texts.  So that
    every language is learned, each gives ``least`` texts or all it has, even if their sum exceeds ``max_rows``.
    """
    sizes = texts.select("lang", F.xxhash64("text").alias("key")).distinct().groupBy("lang").count().collect()
    total = sum(size for _, size in sizes)
    limits = [(lang, int(2 ** 40 * min(1, max(least, max_rows / 2 / len(sizes) + max_rows / 2 * size / total) / size)))
              for lang, size in sizes]
    limits = texts.sparkSession.createDataFrame(limits, "lang string, limit long")
    drawn = texts.join(F.broadcast(limits), "lang").where(F.pmod(F.xxhash64("text"), F.lit(2 ** 40)) < F.col("limit"))
    sample = drawn.select("text", "lang").distinct().toArrow().to_pandas()
    return sample.sort_values(["lang", "text"]).sample(frac=1, random_state=7, ignore_index=True)


def fit(texts: DataFrame, max_rows: int = 6_000) -> LanguageModel:
    """A model from ``text`` and ``lang``; rows without either are ignored.

    Document frequencies come from all rows.  The weights are learned on a sample of about
    ``max_rows`` texts of all languages; a fifth of each language's sets the temperature.
    """
    texts = texts.select("text", "lang").where("text is not null and lang is not null")

    def frequencies(batches):
        seen = np.zeros(BUCKETS, np.int64)
        rows = 0
        for batch in batches:
            for text in batch["text"]:
                seen[ngram_counts(text)[0]] += 1
            rows += len(batch)
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": np.append(found, -1), "docs": np.append(seen[found], rows)})

    docs = np.zeros(BUCKETS + 1)  # the last place has the number of texts
    for bucket, count in texts.mapInPandas(frequencies, "bucket int, docs long").groupBy("bucket").sum("docs").collect():
        docs[bucket] = count
    sample = training_sample(texts, max_rows)
    languages = sorted(sample["lang"].unique())
    model = LanguageModel(languages, np.log((1 + docs[-1]) / (1 + docs[:-1])) + 1, np.zeros((BUCKETS, len(languages))))
    rows = [(b, model.features(b, c)) for b, c in map(ngram_counts, sample["text"])]
    labels = sample["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy()
    fifth = sample.groupby("lang").cumcount().to_numpy() % 5 == 4
    kept_out, learned = np.flatnonzero(fifth), np.flatnonzero(~fifth)
    follow_the_regularised_leader(model, [rows[k] for k in learned], labels[learned])
    if len(kept_out):
        scores = np.stack([rows[k][1] @ model.weights[rows[k][0]] for k in kept_out])
        right = np.arange(len(kept_out)), labels[kept_out]
        model.temperature = min(np.geomspace(0.05, 5, 60),
                                key=lambda t: -np.log(_softmax(scores / t)[right] + 1e-12).mean())
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score`` of each whole text.

    A NULL text or one without a letter is ``und`` with score 0, as is every text if the model
    had nothing to learn from.  Columns named like the results are replaced.
    """
    rest = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(text) for text in batch[text_col]]
            yield batch.drop(columns=text_col).assign(lang_pred=[lang for lang, _ in found],
                                                      score=np.array([score for _, score in found], float))

    schema = rest.drop(text_col).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rest.mapInPandas(run, schema)


def held_out(id_col: str) -> Column:
    """Marks the fifth of documents that no model learns from, by their id; never a missing id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
