"""The corpus stages on rows without an id and on rows that share one."""

import pytest

import corpus_pipeline
from roadmart.session import work_dir
from tests.llm.support import SCHEMA


def row(doc_id, text):
    return doc_id, text, "en", "site1", len(text), "x", "y", 1


def words(name, n=40):
    return " ".join(f"{name}{k}" for k in range(n))


@pytest.fixture(scope="module")
def root(spark):
    folder = work_dir(spark, "test-corpus")
    spark.createDataFrame([(1, words("exam", 12))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    known = [(k, int(k < 140), 0) for k in range(100, 180)]
    spark.createDataFrame(known, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def texts(docs):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in docs.collect())


def test_contaminated_rows_go_by_row(spark, root):
    leaked = words("own") + " " + words("exam", 12)
    docs = spark.createDataFrame([row(None, leaked), row(None, words("a")), row(5, leaked), row(5, words("b"))], SCHEMA)
    assert texts(corpus_pipeline.drop_contaminated(spark, docs, root)) == [(False, 5, words("b")), (True, 0, words("a"))]


def test_one_row_of_each_near_duplicate_group_stays(spark, root):
    rows = [row(None, words("a")), row(None, words("a") + " more"), row(None, words("b")), row(3, words("b") + " more"),
            row(5, words("c")), row(5, words("d")), row(4, words("d") + " more")]
    got = texts(corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), root))
    assert got[:3] == [(False, 3, words("b") + " more"), (False, 4, words("d") + " more"), (False, 5, words("c"))]
    assert len(got) == 4 and got[3][2].startswith(words("a"))


def test_poor_rows_go_by_row(spark, root):
    known = [row(k, words("good") if k < 140 else words("poor")) for k in range(100, 180)]
    odd = [row(None, words("poor")), row(None, words("good")), row(5, words("poor")), row(5, words("good"))]
    got = texts(corpus_pipeline.select_quality(spark, spark.createDataFrame(known + odd, SCHEMA), root))
    assert got == [(False, k, words("good")) for k in (5, *range(100, 140))] + [(True, 0, words("good"))]
