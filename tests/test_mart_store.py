"""The stored mart: what a refresh reports, what it rewrites, and what it refuses."""

import os

import pytest
from pyspark.sql import functions as F

from roadmart.plans import mart
from roadmart.plans.dimensions import hour_dimension
from roadmart.plans.mart_store import MartLoadError, MartStore
from roadmart.schemas import F_VIOLATION, MART_TABLES
from roadmart.session import stored
from roadmart.sources.landed import load_sources
from roadmart.sources.sinks import CsvSink
from tests.support import canonical, data_dir


def changes(df):
    return {r.table_name: (r.rows_before, r.inserted, r.updated, r.deleted, r.rows_after) for r in df.collect()}


def files(home):
    return {os.path.join(folder, f) for folder, _, names in os.walk(home) for f in names if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def tables(spark):
    built = mart.build_mart(spark, load_sources(spark, data_dir("odd")))
    return {name: stored(df, name) for name, df in built.items()}


def test_refresh_reports_and_rewrites_only_what_changed(spark, tables, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))
    assert store.read("f_crash").count() == 0
    size = {name: df.count() for name, df in tables.items()}
    assert changes(store.refresh(tables)) == {name: (0, n, 0, 0, n) for name, n in size.items()}
    for name, df in tables.items():
        assert canonical(store.read(name).collect()) == canonical(df.collect()), name

    written = files(store.home)
    assert changes(store.refresh(tables)) == {name: (n, 0, 0, 0, n) for name, n in size.items()}
    assert files(store.home) == written

    # One crash moves to another month, one goes, one comes; a repeated violation loses a copy and gains two.
    crashes = tables["f_crash"].where("crash_date_key is not null").orderBy("crash_record_id").limit(2).collect()
    moved, gone = (r.crash_record_id for r in crashes)
    id_col = F.col("crash_record_id")
    new_crash = tables["f_crash"].where(id_col == gone).withColumn("crash_record_id", F.lit("new"))
    edited = tables["f_crash"].where(id_col != gone).withColumn(
        "crash_date_key", F.when(id_col == moved, F.lit(19990105)).otherwise(F.col("crash_date_key"))).unionByName(new_crash)
    extra = spark.createDataFrame([("made-up", 20240105, "SPEED", 3)] * 2, F_VIOLATION.schema)
    counts = changes(store.refresh({"f_crash": edited, "f_violation": tables["f_violation"].unionByName(extra)}))
    n, v = size["f_crash"], size["f_violation"]
    assert counts == {"f_crash": (n, 1, 1, 1, n), "f_violation": (v, 2, 0, 0, v + 2)}
    assert canonical(store.read("f_crash").collect()) == canonical(edited.collect())
    assert changes(store.refresh({"f_violation": tables["f_violation"].unionByName(extra.limit(1))}))["f_violation"] == (
        v + 2, 0, 0, 1, v + 1)
    assert store.read("d_hour").count() == 24  # tables that weren't refreshed stay
    rewritten = {f.split("part=")[1].split("/")[0] for f in files(store.home) - written if "f_crash" in f}
    assert "199901" in rewritten and len(rewritten) <= 3


def test_refresh_refuses_broken_keys_and_keeps_the_mart(spark, tmp_path):
    store, hours = MartStore(spark, str(tmp_path / "mart")), hour_dimension(spark)
    store.refresh({"d_hour": hours})
    no_key = hours.limit(1).withColumn("hour_key", F.lit(None).cast("int"))
    for broken in (hours.unionByName(hours.limit(1)), hours.unionByName(no_key)):
        with pytest.raises(MartLoadError):
            store.refresh({"d_hour": broken})
    assert canonical(MartStore(spark, store.home).read("d_hour").collect()) == canonical(hours.collect())


def test_findings_are_counted_while_writing(spark, tmp_path):
    store, hours = MartStore(spark, str(tmp_path / "mart")), hour_dimension(spark)
    long_text = F.when(F.col("hour_key") < 3, "midnight").otherwise(F.col("day_night"))
    store.refresh({"d_hour": hours.withColumn("day_night", long_text).withColumn("meridiem_hour", F.lit(40000))})
    assert {tuple(r) for r in store.findings().collect()} == {
        ("d_hour", "smallint_range", "meridiem_hour", 24), ("d_hour", "max_length", "day_night", 3)}


def test_stored_tables_round_trip_through_csv(spark, tables, tmp_path):
    csv = CsvSink(str(tmp_path / "csv"))
    for name in ("d_street", "d_camera", "f_crash", "f_congestion"):
        csv.write(tables[name], name)
        back = csv.read(spark, name, MART_TABLES[name].schema)
        blank_is_null = [canonical([tuple(None if v == "" else v for v in row) for row in df.collect()]) for df in (back, tables[name])]
        assert blank_is_null[0] == blank_is_null[1]
