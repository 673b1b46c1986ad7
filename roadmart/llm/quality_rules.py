"""Find anomalous documents by an isolation forest over rule statistics of their texts.

Random splits isolate a document after few steps if its statistics lie where good documents
are rare.  The trees split the whole range of the statistics, so a region without any good
document ends a path at once.  The path length that still counts as normal is calibrated on
all labelled documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.llm.words import span_hashes, windows, word_spans
from roadmart.session import stored

RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct"]
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_MARK = np.isin(np.arange(256), list(b"!?.,;:-_=+~/\\@^'\"()[]{}"))


def rule_counts(text: str | None) -> list[int]:
    """The statistics named in ``RULES`` of a whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return [0, 0, int(_SYMBOL[data].sum())] + [0] * 5
    words = span_hashes(data, starts, ends)
    # Lines with a word, by the hash of their bytes.
    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = span_hashes(data, line_starts[filled], line_ends[filled])
    # Words inside three-word windows that occur more than once.
    _, which, times = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words) + 2, bool)
    again = np.flatnonzero(times[which] > 1)
    for k in range(3):
        repeated[again + k] = True
    inside = int((ends - starts).sum()) - int(((data & 0xC0) == 0x80).sum())
    return [len(words), inside, int(_SYMBOL[data].sum()), len(lines) - len(np.unique(lines)), int(repeated.sum()),
            int(_UPPER[data].sum()), int(_MARK[data].sum()), len(np.unique(words))]


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the counts of ``RULES`` for each row."""
    def run(batches):
        for batch in batches:
            counts = np.array([rule_counts(text) for text in batch["text"]], np.int64).reshape(-1, len(RULES))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(counts, columns=RULES, index=batch.index)], axis=1)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "doc_id long, " + ", ".join(f"{rule} long" for rule in RULES))


def shares(counts: pd.DataFrame) -> np.ndarray:
    """The statistics per word or character, which texts of any length can be compared by."""
    words, chars = counts["n_words"].clip(lower=1), counts["word_chars"].clip(lower=1)
    return np.stack([counts["word_chars"] / words / 20, counts["n_symbols"] / words, counts["n_dup_lines"] / words * 10,
                     counts["n_repeat_words"] / words, counts["n_upper"] / chars, counts["n_marks"] / words], axis=1).clip(0, 1)


class IsolationForest:
    """Trees of random splits, grown over ``sample`` points each; ``fit`` needs at least one point."""

    def __init__(self, trees: int = 100, sample: int = 256, depth: int = 12, seed: int = 5):
        self.trees, self.sample, self.depth, self.rng, self.roots = trees, sample, depth, np.random.default_rng(seed), []

    def fit(self, points: np.ndarray) -> "IsolationForest":
        size = min(self.sample, len(points))
        low, high = np.zeros(points.shape[1]), np.ones(points.shape[1])
        self.roots = [self._grow(points[self.rng.choice(len(points), size, replace=False)], low, high, 0)
                      for _ in range(self.trees)]
        return self

    def _grow(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int):
        if len(points) <= 1 or depth == self.depth:
            return depth + 2 * np.log(max(len(points), 1)) + (len(points) > 0)
        axis = int(self.rng.integers(points.shape[1]))
        at = self.rng.uniform(low[axis], high[axis])
        left_high, right_low = high.copy(), low.copy()
        left_high[axis] = right_low[axis] = at
        below = points[:, axis] < at
        return (axis, at, self._grow(points[below], low, left_high, depth + 1),
                self._grow(points[~below], right_low, high, depth + 1))

    def path_length(self, points: np.ndarray) -> np.ndarray:
        """The mean steps until each point is alone; short for anomalies."""
        total = np.zeros(len(points))
        for root in self.roots:
            open_nodes = [(root, np.arange(len(points)))]
            while open_nodes:
                node, rows = open_nodes.pop()
                if not isinstance(node, tuple):
                    total[rows] += node
                elif len(rows):
                    below = points[rows, node[0]] < node[1]
                    open_nodes += [(node[2], rows[below]), (node[3], rows[~below])]
        return total / max(len(self.roots), 1)


def best_threshold(scored: DataFrame) -> float:
    """The path length that leaves the fewest labelled rows on the wrong side; of equals the lowest.

    ``scored`` has ``path_length`` and ``quality``; lengths are told apart to a hundredth.
    """
    step = F.floor(F.col("path_length") * 100).alias("step")
    bins = scored.groupBy(step).agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("poor")).toArrow().to_pandas()
    bins = bins.sort_values("step")
    gained = (bins["poor"] - bins["good"]).cumsum()  # by a cut just above each step
    if bins.empty or gained.max() <= 0:
        return 0.0
    return (int(bins["step"].iloc[int(gained.to_numpy().argmax())]) + 1) / 100


def flag_anomalies(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the counts of ``RULES``, ``base_failed``, ``path_length`` and ``kept`` for every row.

    Words are separated by ASCII white space.  A document fails the base rules with fewer than 50 words or
    with over half of its words in repeated three-word windows.  Of the others, those with a path length
    below the threshold go.  The forest is grown on about ``max_rows`` documents labelled ``quality`` 1; the
    threshold is the best one for all labelled documents that pass the base rules.  Without good ones,
    only the base rules decide.  A NULL or empty text has no words and fails; repeated rows give equal results.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = stored(rule_statistics(docs, id_col, text_col).withColumn("base_failed", failed), "rules")
    known = counts.where("not base_failed").join(
        labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
    good = known.where("quality = 1")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, max_rows / max(good.count(), 1)))
    sample = good.where(draw).orderBy("doc_id", *RULES).toArrow().to_pandas()
    if sample.empty:
        return counts.select("*", F.lit(None).cast("double").alias("path_length"), (~F.col("base_failed")).alias("kept"))
    forest = docs.sparkSession.sparkContext.broadcast(IsolationForest().fit(shares(sample)))

    def run(batches):
        for batch in batches:
            yield batch.assign(path_length=forest.value.path_length(shares(batch)))

    def scored(rows: DataFrame) -> DataFrame:
        return rows.mapInPandas(run, rows.withColumn("path_length", F.lit(0.0)).schema)

    threshold = best_threshold(scored(known))
    return scored(counts).withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= threshold))
