"""Jobs whose result has no exact SQL statement: approximate sketches, graph grouping,
learning jobs and mart writes, each checked against a brute-force or round-trip version."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from roadmart import jobs
from roadmart.plans import models
from roadmart.sources.sinks import CsvSink
from tests.support import canonical, data_dir, duck

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def con():
    return duck(data_dir(FOLDER))


def test_approx_distinct_segments_within_five_percent(spark):
    got = jobs.approx_distinct_segments_daily(spark, data_dir(FOLDER)).collect()
    exact = {r.date_key: (r.readings, r.segments) for r in jobs.congestion_fact_deduplicated(
        spark, data_dir(FOLDER)).where(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("segment_id").alias("segments")).collect()}
    assert len(got) == len(exact)
    for r in got:
        readings, segments = exact[r.date_key]
        assert r.readings == readings
        assert abs(r.segments_approx - segments) <= 0.05 * segments


def test_approx_quantiles_within_rank_tolerance(spark):
    fact = jobs.congestion_fact_deduplicated(spark, data_dir(FOLDER))
    speeds = {}
    for r in fact.select("segment_id", "speed").collect():
        speeds.setdefault(r.segment_id, []).append(r.speed)
    for r in jobs.approx_segment_speed_quantiles(spark, data_dir(FOLDER)).collect():
        values = sorted(speeds[r.segment_id])
        n = len(values)
        assert r.readings == n
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, r.median_speed), (0.9, r.p90_speed)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_street_components_match_union_find(spark, con):
    rows = con.sql("""SELECT upper(trim(street)), upper(trim(from_street)), upper(trim(to_street))
                      FROM traffic_hist""").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for a, b, c in rows:
        a, b, c = [v if v else None for v in (a, b, c)]
        for v in (a, b, c):
            if v:
                find(v)
        if a and b:
            union(a, b)
        if a and c:
            union(a, c)
    sizes = {}
    for n in parent:
        sizes[find(n)] = sizes.get(find(n), 0) + 1
    expect = {(n, find(n), sizes[find(n)]) for n in parent}
    got = {tuple(r) for r in jobs.street_network_components(spark, data_dir(FOLDER)).collect()}
    assert got == expect


def test_injury_model_learns_a_planted_signal(spark):
    # Crashes made up for the test: rain in the dark nearly always means injuries, other
    # conditions rarely do (a perfect scorer would reach an AUC of about 0.96).
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        weather = rng.choice(["RAIN", "CLEAR"])
        light = rng.choice(["DARKNESS", "DAYLIGHT"])
        risky = weather == "RAIN" and light == "DARKNESS"
        injured = 1 if rng.random() < (0.95 if risky else 0.02) else 0
        rows.append((f"c{i:05d}", weather, light, rng.choice([25, 30, 35]), rng.randint(1, 3), rng.randint(0, 23),
                     20240101 + rng.randint(0, 27), injured, rng.choice([None, 1, 2, 3])))
    crashes = spark.createDataFrame(
        rows, "crash_record_id string, weather_condition string, lighting_condition string, posted_speed_limit int, "
              "num_units int, crash_hour_key int, crash_date_key int, injuries_total int, street_key int")
    for c in models.CATEGORICAL:
        if c not in crashes.columns:
            crashes = crashes.withColumn(c, F.lit(None).cast("string"))
    scored = models.crash_injury_model(crashes, jobs.date_dimension(spark, data_dir(FOLDER))).persist()
    assert scored.count() == 3000 == scored.select("crash_record_id").distinct().count()
    assert models.holdout_auc(scored) > 0.8


def test_injury_model_scores_after_a_metric_was_observed(spark):
    count = Observation()
    spark.range(3).observe(count, F.count(F.lit(1)).alias("rows")).collect()
    assert count.get == {"rows": 3}
    crashes = spark.range(60).select(
        F.col("id").cast("string").alias("crash_record_id"), *[F.lit("CLEAR").alias(c) for c in models.CATEGORICAL],
        *[F.lit(1).alias(c) for c in ("posted_speed_limit", "num_units", "crash_hour_key", "street_key")],
        F.lit(20240101).alias("crash_date_key"), (F.col("id") % 2).cast("int").alias("injuries_total"))
    scored = models.crash_injury_model(crashes, jobs.date_dimension(spark, data_dir(FOLDER))).collect()
    assert len(scored) == 60 and all(0 < r.injury_probability < 1 for r in scored)


def test_speed_forecast_uses_profile_and_live_level(spark):
    fact = spark.createDataFrame(
        [(1, "2024-01-01 10:05:00", 20), (1, "2024-01-08 10:15:00", 30), (1, "2024-01-08 11:05:00", 40)],
        "segment_id bigint, t string, speed int").withColumn("timestamp", F.to_timestamp_ntz("t"))
    live = spark.createDataFrame([(1, "2024-01-08 10:30:00", 35)], "segment_id bigint, t string, speed int") \
        .withColumn("timestamp", F.to_timestamp_ntz("t"))
    out = {r.horizon: r for r in models.segment_speed_forecast(fact, live, horizon_hours=2).collect()}
    # Monday 10:00 baseline is 25; the live reading at 10:30 is 10 above it; latest history is 11:05.
    # No reading is from 12:00 or 13:00, so the baseline is the segment's mean of 30.
    assert out[1].forecast_hour == dt.datetime(2024, 1, 8, 12) and out[2].forecast_hour.hour == 13
    assert [(out[h].baseline_speed, out[h].forecast_speed, out[h].history_readings) for h in (1, 2)] == [
        (30, 35, 0), (30, 32.5, 0)]
    profile = {(r.day_of_week, r.hour): r.baseline_speed for r in models.speed_profile(fact).collect()}
    assert profile[(2, 10)] == 25 and profile[(2, 11)] == 40


def test_baseline_falls_back_from_weekday_to_hour_to_segment_to_all(spark):
    profile = spark.createDataFrame(
        [(1, 2, 10, 20.0, 1), (1, 3, 10, 30.0, 3), (1, 3, 11, 50.0, 4), (2, 2, 10, 10.0, 8)],
        "segment_id bigint, day_of_week int, hour int, baseline_speed double, history_readings bigint")
    rows = spark.createDataFrame([(1, 2, 10), (1, 4, 10), (1, 2, 5), (9, 2, 10)], "segment_id bigint, day_of_week int, hour int")
    got = {(r.segment_id, r.day_of_week, r.hour): (r.baseline_speed, r.history_readings)
           for r in models.with_baseline(rows, profile).collect()}
    assert got == {(1, 2, 10): (20, 1), (1, 4, 10): (27.5, 0), (1, 2, 5): (38.75, 0), (9, 2, 10): (24.375, 0)}


def test_every_segment_with_history_has_a_forecast(spark):
    forecast = jobs.segment_speed_forecast(spark, data_dir(FOLDER))
    assert forecast.count() > 0 and forecast.where("forecast_speed is null").count() == 0


def test_csv_text_reads_back_exactly(spark, tmp_path):
    texts = [" 100 N OAK ST ", "two\nlines", "old\r\nlines", 'a "quoted" word', '"', "back\\slash", 'end\\"', "a,b", "\\", "\t", None, "#1", "é"]
    rows = spark.createDataFrame([(k, text, text) for k, text in enumerate(texts)], "n int, first string, last string")
    sink = CsvSink(str(tmp_path / "csv"))
    sink.write(rows.repartition(2), "texts")
    assert canonical(sink.read(spark, "texts", rows.schema).collect()) == canonical(rows.collect())


def test_speed_profile_beats_flat_mean_on_a_held_out_week(spark):
    # Readings made up for the test: rush hours (7-9, 16-18) are slow, nights are fast, plus noise.
    rng = random.Random(23)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for day in range(35):
        for hour in range(24):
            base = 15 if hour in (7, 8, 16, 17) else (45 if hour < 6 else 30)
            for seg in (1, 2):
                t = start + dt.timedelta(days=day, hours=hour, minutes=rng.randint(0, 59))
                rows.append((seg, t, max(0, base + rng.randint(-5, 5))))
    df = spark.createDataFrame(rows, "segment_id bigint, timestamp timestamp_ntz, speed int")
    cutoff = dt.datetime(2024, 1, 29)
    train, held = df.where(F.col("timestamp") < cutoff), df.where(F.col("timestamp") >= cutoff)
    profile = models.speed_profile(train)
    scored = held.withColumns({"day_of_week": F.dayofweek("timestamp"), "hour": F.hour("timestamp")}).join(
        profile, ["segment_id", "day_of_week", "hour"], "left")
    flat = train.agg(F.avg("speed")).first()[0]
    errors = scored.agg(F.avg(F.abs(F.col("speed") - F.col("baseline_speed"))).alias("profile"),
                        F.avg(F.abs(F.col("speed") - F.lit(flat))).alias("flat")).first()
    assert errors.profile < 0.5 * errors.flat


def test_load_outcomes_agree_with_the_facts(spark):
    root = data_dir(FOLDER)
    got = {(r.source, r.outcome): r.rows for r in jobs.mart_load_reconciliation(spark, root).collect()}
    assert got["crashes", "loaded"] == jobs.crash_fact(spark, root).count()
    assert got["traffic_hist", "loaded"] == jobs.congestion_fact_deduplicated(spark, root).count()
    assert got["redlight_cam", "loaded"] + got["speed_cam", "loaded"] == jobs.violation_fact(spark, root).count()
