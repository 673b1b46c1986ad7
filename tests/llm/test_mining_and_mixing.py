"""Collocations, source mixes and whitened embeddings, against plain versions on small made-up rows."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadmart.llm import contour, mixing, phrases, quotient_filter, whitening
from tests.llm.support import corpus, fold, frame, multiset


def plain_collocations(rows, min_count, longest, top):
    counts, n = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", fold(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if a >= min_count and len(p) > 1}
        hidden = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and a >= count[p[i:j]]}
        scored = []
        for p, a in often.items():
            score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            if p not in hidden:
                scored.append((-score, -a, " ".join(p).encode(), (count[p[:k]], count[p[k:]], n[lang], score)))
        out += [(lang, i + 1, p.decode(), -a, *rest) for i, (_, a, p, rest) in enumerate(sorted(scored)[:top])]
    return out


def test_collocations(spark):
    rows = corpus()
    rows += [(None, "New York, new york! new  york\tcity; the city of new york city. İstanbul é\x0bÉ é", lang, "s", 1, "x", "y", 1)
             for lang in ("en", None) for _ in range(9)]
    docs = frame(spark, rows)
    for options in ({"min_count": 6, "longest": 5, "top": 2000}, {"min_count": 9, "longest": 3, "top": 4}):
        want = plain_collocations([(r[1], r[2]) for r in rows], **options)
        assert want and multiset(phrases.collocations(docs, **options).collect()) == multiset(want)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_collocations_of_one_phrase_in_every_task(spark):
    """A phrase that fills most texts is counted once for each place, also over many partitions."""
    rows = [("a b c " * 50, "en")] * 40 + [("b a", "en")] * 3
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(7)
    assert multiset(phrases.collocations(docs, min_count=3).collect()) == multiset(plain_collocations(rows, 3, 5, 2000))


@settings(max_examples=80, deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2 ** 31 - 1)] * 2, *[st.integers(0, 2)] * 3), max_size=60),
       st.integers(2, 5), st.integers(2, 31), st.integers(8, 23))
def test_quotient_filters_lose_nothing(rows, length, id_bits, bits):
    """Filters of two shards, cut into runs and merged, hold every sequence with its exact count."""
    rows = [tuple(k % (1 << id_bits) for k in row[:length]) for row in rows + rows[:7]]
    packing = quotient_filter.Packing(length, id_bits)
    shards = [np.array(part, np.int64).reshape(-1, length) for part in (rows[::2], rows[1::2])]
    runs = {}
    for shard in shards:
        for quotient, run in quotient_filter.Filter(*packing.keys(shard), np.ones(len(shard), np.int64)).runs(packing, bits):
            runs.setdefault(quotient, []).append(quotient_filter.Filter.of_run(run, quotient, packing, bits))
    found = Counter()
    for parts in runs.values():
        merged = quotient_filter.Filter.merged(parts)
        ids = packing.sequences(merged.key, merged.others)
        assert len({tuple(row) for row in ids.tolist()}) == len(ids)
        found.update(dict(zip(map(tuple, ids.tolist()), merged.count.tolist())))
    assert found == Counter(rows)


def test_equal_keys_of_different_sequences_stay_apart():
    key = np.array([5, 5, 5, 7], np.uint64)
    others = np.array([[1], [2], [1], [1]], np.uint32)
    merged = quotient_filter.Filter(key, others, np.ones(4, np.int64))
    assert sorted(zip(merged.key.tolist(), merged.others[:, 0].tolist(), merged.count.tolist())) == [(5, 1, 2), (5, 2, 1), (7, 1, 1)]


def plain_targets(sizes, weights, share, most):
    """Give what is left by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in names}
        above = {s for s in names if s not in full and target[s] >= most * sizes[s]}
        if not above or above | full == set(names):
            return {s: min(target[s], most * sizes[s]) for s in names}
        full |= above


def test_mix(spark):
    rows = corpus(300) + [(900 + k, "a b c", "en", "ß", 5, "x", "y", 1) for k in range(50)]
    docs = frame(spark, rows)
    got = mixing.document_copies(docs, (5, 2, 1), share=1.5).collect()
    size = {r[:1] + r[3:4] + (r[1],): len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    assert multiset((r.doc_id, r.source, r.size) for r in got) == multiset(
        (r[0], r[3], size[r[0], r[3], r[1]]) for r in rows)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
    targets = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 2
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))

    again = mixing.document_copies(docs.repartition(5, "text"), (5, 2, 1), share=1.5).collect()
    assert multiset(again) == multiset(got)
    emitted = mixing.mixed(docs, (5, 2, 1), share=1.5).groupBy("source").count().collect()
    assert dict(map(tuple, emitted)) == {s: n for s in sizes if (n := sum(r.copies for r in got if r.source == s))}


def test_mix_without_words_or_rows(spark):
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [(r.target, r.copies) for r in mixing.document_copies(blank, (5, 2, 1), share=1.5).collect()] == [(0.0, 0)] * 2
    assert mixing.document_copies(blank.limit(0), (5, 2, 1)).count() == 0


def made_up_vectors(n=300, size=12):
    rng = np.random.default_rng(5)
    return (rng.standard_normal((n, size)) * np.linspace(1, 3, size)) @ rng.standard_normal((size, size))


def test_whitening(spark):
    vectors = made_up_vectors()
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(7, vectors[7].tolist())] * 40
    odd = [(900, None), (901, [None] + [1.0] * 11), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0]), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    fixed = table.select("vec_id", whitening.fixed_point(F.col("embedding")).alias("vector"), F.lit(1).alias("id"))
    model = whitening.fit(fixed)
    got = whitening.whiten(fixed, model).collect()

    whole = [[int(np.floor(1024 * c)) + 100_000 for c in v] for _, v in rows]
    n, sums = len(whole), [sum(column) for column in zip(*whole)]
    want = sorted((k, sum((n * x - s) ** 2 for x, s in zip(v, sums))) for (k, _), v in zip(rows, whole))
    assert sorted((r.id, r.deviation) for r in got) == want
    centred = np.array(whole) - np.array(sums) / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    assert model.variances == pytest.approx(values[::-1][:8], rel=1e-12)
    assert model.explained == pytest.approx(values[::-1][:8] / np.trace(covariance), rel=1e-9)
    expected = {k: c @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]) for (k, _), c in zip(rows, centred)}
    assert np.abs(np.abs([r.whitened for r in got]) - np.abs([expected[r.id] for r in got])).max() < 1e-8
    assert model.identity_error < 1e-9


def test_whitening_of_few_directions(spark):
    def fit(rows):
        return whitening.fit(spark.createDataFrame(rows, "vec_id long, vector array<long>"))

    assert fit([(1, None), (2, [])]) is None
    flat = fit([(k, [k, 2 * k, 7]) for k in range(9)])
    assert len(flat.variances) == 1 and flat.explained == pytest.approx([1])
    assert len(fit([(1, [4, 5])] * 3).variances) == 0


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 20), st.integers(1, 8), st.integers(0, 10 ** 6))
def test_eigenvalues_with_ties(size, count, seed):
    """Repeated, zero and distinct eigenvalues are all found and counted."""
    rng = np.random.default_rng(seed)
    values = np.sort(rng.choice([0.0, 1.0, 1.0 + 1e-7, 4.0, 9.0, *rng.random(5)], size))[::-1]
    directions, _ = np.linalg.qr(rng.standard_normal((size, size)))
    matrix = directions * values @ directions.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = contour.largest(matrix, count)
    want = values[values > 0][:count]
    assert len(found) == len(want) and np.abs(found - want).max(initial=0) < 1e-12 * max(size, 9)
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-11
    assert contour.count_above(matrix, 0.9999) == (values > 0.9999).sum()


@pytest.mark.parametrize("main", [[], [50.0, 20.0, 5.0]])
def test_eigenvalues_close_together(main):
    """Many vectors that spread evenly in all directions have nearly equal variances in them."""
    rng = np.random.default_rng(2)
    values = np.sort([*main, *(1 + 1e-3 * rng.standard_normal(64 - len(main)))])[::-1]
    directions, _ = np.linalg.qr(rng.standard_normal((64, 64)))
    matrix = directions * values @ directions.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = contour.largest(matrix, 8)
    assert found == pytest.approx(values[:8], rel=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-12
