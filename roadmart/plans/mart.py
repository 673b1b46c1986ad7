"""The batch job: build the whole mart from the landed sources.

Dimensions are built before facts and the street dimension once (its numbering
is checkpointed, so its four consumers share one computation).  Every table is
conformed to its declared columns and types.  ``mart_store`` keeps the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.operators.quality import audit_constraints, conform_to_contract
from roadmart.plans import dimensions as dims
from roadmart.plans import facts
from roadmart.schemas import MART_TABLES
from roadmart.session import checkpoint_dir


def build_mart(spark: SparkSession, sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight mart tables, conformed to their declared schemas, in load order."""
    d_street = dims.street_dimension(sources["streets"])
    staged = dims.camera_staging(sources["redlight_cam"], sources["speed_cam"])
    tables = {
        "d_street": d_street,
        "d_camera": dims.camera_dimension(staged, d_street),
        "d_segment": dims.segment_dimension(sources["traffic_hist"], d_street),
        "d_date": dims.date_dimension(spark),
        "d_hour": dims.hour_dimension(spark),
        "f_violation": facts.violation_fact(sources["redlight_cam"], sources["speed_cam"]),
        "f_congestion": facts.dedup_congestion(facts.congestion_fact(sources["traffic_hist"])),
        "f_crash": facts.crash_fact(sources["crashes"], d_street),
    }
    return {name: conform_to_contract(df, MART_TABLES[name].schema) for name, df in tables.items()}


def materialize(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Compute each table once into the shared checkpoint folder (for results returned lazily)."""
    checkpoint_dir(next(iter(tables.values())).sparkSession)
    return {name: df.checkpoint(eager=True) for name, df in tables.items()}


def audit_mart(tables: dict[str, DataFrame]) -> DataFrame:
    """Constraint violations of every table: ``table_name, check, column, violations``."""
    return reduce(lambda a, b: a.unionByName(b),
                  [audit_constraints(df, MART_TABLES[name]) for name, df in tables.items()])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows`` of each table."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()])


def source_summary(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows read and declared column count per loaded source."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("source"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
