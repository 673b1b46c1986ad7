"""Landed sources in both layouts: Parquet tables and headered CSV extracts."""

import os

from pyspark.sql import functions as F

from roadmart.schemas import SOURCE_SCHEMAS
from roadmart.sources.landed import load_sources
from tests.support import canonical, data_dir


def test_csv_extracts_bind_by_position_and_crashes_by_name(spark, tmp_path):
    root = str(tmp_path / "landed")
    parquet = load_sources(spark, data_dir("odd"), register=False)
    raw_crashes = spark.read.parquet(os.path.join(data_dir("odd"), "crashes.parquet"))
    for name, df in parquet.items():
        out = raw_crashes if name == "crashes" else df
        if name == "streets":
            # Header names that match nothing: a fixed layout is bound by position.
            out = out.toDF(*[f"col{i}" for i in range(len(out.columns))])
        if name == "crashes":
            # Columns in another order and letter case: the crash extract is bound by name.
            out = out.select(*[F.col(c).alias(c.upper()) for c in reversed(out.columns)])
        out.coalesce(1).write.option("header", True).csv(f"{root}/{name}/{name}.csv")
    loaded = load_sources(spark, root, fmt="csv")
    for name, df in loaded.items():
        assert df.columns == SOURCE_SCHEMAS[name].names
        assert df.count() == parquet[name].count()
    numeric = ["min_address", "max_address"]
    assert canonical(loaded["streets"].select(*numeric).collect()) == canonical(
        parquet["streets"].select(*numeric).collect())
    ids = ["crash_record_id", "injuries_total", "latitude"]
    assert canonical(loaded["crashes"].select(*ids).collect()) == canonical(parquet["crashes"].select(*ids).collect())
    assert spark.sql("SELECT count(*) FROM traffic_hist").first()[0] == parquet["traffic_hist"].count()
