"""Operators that learn, on made-up texts whose right answer is known, with odd rows and empty tables."""

import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from roadmart.llm import importance_resampling, language_id, quality_rules

SYLLABLES = {"en": ["the", "ing", "wh", "and", "er"], "de": ["sch", "ung", "ein", "keit", "ü"]}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out = []
    for k in range(300):
        lang = "en" if k % 2 else "de"
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(60, 120))]
        poor = k % 5 == 0
        out.append((k, " ".join(w + "$$$ ***" if poor else w for w in words), lang, int(not poor)))
    return out + [(900, None, "en", None), (901, "", "de", None), (902, "123 ...", None, None), (None, "the and", "en", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")


@pytest.fixture(scope="module")
def labels(docs):
    return docs.where("label is not null and doc_id % 3 > 0").selectExpr("doc_id", "label as quality", "0 as toxic")


def test_language_of_texts_kept_out(docs):
    model = language_id.fit(docs.where("doc_id % 5 > 0"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert len(got) == 304
    assert all(got[k].lang_pred == ("en" if k % 2 else "de") and 0.5 < got[k].score <= 1 for k in range(300))
    assert [(got[k].lang_pred, got[k].score) for k in (900, 901, 902)] == [("und", 0.0)] * 3


def test_rare_languages_are_learned_and_copies_count_once(spark, docs):
    rare = [(k, " ".join(["kvo", "zji", "plu"][(k + j) % 3] + "xq" * (j % 2) for j in range(20 + k)), "xx", None) for k in range(9)]
    copies = docs.where("doc_id = 1").crossJoin(spark.range(5000).select("id")).drop("id")
    every = docs.union(spark.createDataFrame(rare, docs.schema)).union(copies).where("text is not null and lang is not null")
    assert 60 <= len(language_id.training_sample(every, 100)) <= 160
    model = language_id.fit(every, max_rows=100)
    assert model.languages == ["de", "en", "xx"]
    assert model.predict("zji pluxq kvo zjixq plu kvoxq zji pluxq")[0] == "xx"


def test_nothing_to_learn_languages_from(docs):
    model = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, model).collect()} == {"und"}


def test_selection_keeps_good_documents_only(docs, labels):
    got = {r.doc_id: r.kept for r in importance_resampling.select_like_target(docs, labels).collect()}
    assert all(got[k] == (k % 5 > 0) for k in range(300))
    assert got[900] and got[901] and got[902]
    assert importance_resampling.select_like_target(docs.limit(0), labels).count() == 0


def test_selection_drops_frequent_text_that_nobody_labelled(spark, docs, labels):
    rng = random.Random(5)
    junk = [(1000 + k, " ".join(f"zq{rng.randint(1, 40)}x" for _ in range(80)), "en", None) for k in range(40)]
    both = docs.union(spark.createDataFrame(junk, docs.schema))
    got = {r.doc_id: r.kept for r in importance_resampling.select_like_target(both, labels).collect()}
    assert not any(got[k] for k in range(1000, 1040))
    assert all(got[k] == (k % 5 > 0) for k in range(300))


def test_selection_learns_from_rare_words(spark, rows, docs, labels):
    """Six words that occur in five toxic documents, which else read like good ones, and in one without a label."""
    marks = " ".join(f"vex{k}" for k in range(6))
    more = [(2000 + k, f"{rows[10 * k + 1][1]} {marks}", "en", None) for k in range(6)]
    both = docs.union(spark.createDataFrame(more, docs.schema))
    known = labels.union(spark.createDataFrame([(2000 + k, 1, 1) for k in range(5)], labels.schema))
    got = {r.doc_id: r.kept for r in importance_resampling.select_like_target(both, known).collect()}
    assert not any(got[k] for k in range(2000, 2006))


def test_selection_holds_little_more_than_its_model(docs, labels):
    """Two languages with two kinds and unlabelled text make ratios of 6 MB; the counts behind them stay in the tasks."""
    kind = F.when(F.col("quality") == 1, "good").otherwise("poor")
    tracemalloc.start()
    try:
        importance_resampling.importance(docs, labels, kind, "good")
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


def test_resampling_draws_in_proportion_to_the_weights(spark):
    """Of two equally large groups, one with a ninth of the other's weight has about a tenth of a small sample."""
    rows = spark.range(40_000).selectExpr("id as doc_id", "if(id % 2 = 0, 0.0D, ln(9.0D)) as log_weight")
    kept = importance_resampling.resample(rows, 2_000).where("kept")
    assert kept.count() == 2_000
    assert 130 < kept.where("log_weight = 0").count() < 270


def test_rules_flag_anomalous_documents(docs, labels):
    got = {r.doc_id: r.kept for r in quality_rules.flag_anomalies(docs, labels).collect()}
    assert not any(got[k] for k in (*range(0, 300, 5), 900, 901, 902))
    assert sum(got[k] for k in range(300)) > 200
    assert quality_rules.flag_anomalies(docs, labels.limit(0)).where("kept").count() > 0
