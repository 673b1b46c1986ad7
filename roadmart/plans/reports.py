"""Reports over the mart: speeds, violations, crashes and a per-street scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.operators.graph import connected_components
from roadmart.plans.dimensions import DATE_ROWS, HOUR_ROWS
from roadmart.operators.relational import bounded_broadcast
from roadmart.operators.sequence import previous_in_sequence, runs, trailing_window


def segment_speed_by_daypart(f_congestion: DataFrame, d_date: DataFrame, d_hour: DataFrame) -> DataFrame:
    """Average speed per segment, by weekday/weekend and day/night.

    Both calendar dimensions are small and fixed in size, so they are broadcast;
    the aggregate is combined map-side, which also absorbs a hot segment.
    """
    days = bounded_broadcast(d_date.select("date_key", "is_week_day"), rows_at_most=DATE_ROWS)
    hours = bounded_broadcast(d_hour.select("hour_key", "day_night"), rows_at_most=HOUR_ROWS)
    return (
        f_congestion.join(days, "date_key").join(hours, "hour_key")
        .groupBy("segment_id", "is_week_day", "day_night")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"))
    )


def hourly_speed_profile(f_congestion: DataFrame) -> DataFrame:
    """City-wide readings, distinct segments and mean speed per hour of day."""
    return (
        f_congestion.where(F.col("hour_key").isNotNull()).groupBy("hour_key")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("segment_id").alias("segments"),
             F.avg("speed").alias("avg_speed"))
    )


def daily_violations_by_type(f_violation: DataFrame) -> DataFrame:
    """Violations, rows and distinct cameras per day and camera type."""
    return (
        f_violation.where(F.col("violation_date_key").isNotNull())
        .groupBy("violation_date_key", "violation_type")
        .agg(F.sum("violations").alias("violations"), F.count(F.lit(1)).alias("rows"),
             F.count_distinct("camera_id").alias("cameras"))
    )


def top_cameras_by_violations(f_violation: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cameras with the most violations of each type (ties by camera id)."""
    totals = (
        f_violation.where(F.col("camera_id").isNotNull())
        .groupBy("violation_type", "camera_id").agg(F.sum("violations").alias("total"))
        .where(F.col("total").isNotNull())
    )
    order = [F.col("total").desc(), F.col("camera_id").asc()]
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("violation_type").orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select("violation_type", F.col("rank").cast("int"), "camera_id",
                                                    F.col("total").cast("bigint"))


def month_of(key: str) -> F.Column:
    """``yyyyMM`` of a ``yyyyMMdd`` integer key."""
    return F.floor(F.col(key) / 100).cast("int")


def monthly_camera_violations(f_violation: DataFrame) -> DataFrame:
    """Violations and distinct reporting days per camera, type and month."""
    return (
        f_violation.where(F.col("camera_id").isNotNull() & F.col("violation_date_key").isNotNull())
        .groupBy("camera_id", "violation_type", month_of("violation_date_key").alias("month"))
        .agg(F.sum("violations").alias("violations"), F.count_distinct("violation_date_key").alias("days"))
    )


def violations_by_street(f_violation: DataFrame, d_camera: DataFrame, d_street: DataFrame) -> DataFrame:
    """Violations and distinct cameras per resolved street (one row for cameras with no street).

    Violations are summed per camera first, so only one row per camera meets the
    camera dimension.
    """
    per_camera = f_violation.groupBy("camera_id").agg(F.sum("violations").alias("violations"))
    cams = per_camera.join(bounded_broadcast(d_camera.select("camera_id", "street_key"), materialize=True),
                           "camera_id")
    names = bounded_broadcast(d_street.select("street_key", "full_street_name"))
    return (
        cams.join(names, "street_key", "left")
        .groupBy("street_key", "full_street_name")
        .agg(F.sum("violations").alias("violations"), F.count_distinct("camera_id").alias("cameras"))
    )


def _crash_measures() -> list:
    return [
        F.count(F.lit(1)).alias("crashes"),
        F.count_if(F.col("injuries_total") > 0).alias("injured_crashes"),
        F.coalesce(F.sum("injuries_total"), F.lit(0)).cast("bigint").alias("injuries"),
        F.coalesce(F.sum("injuries_fatal"), F.lit(0)).cast("bigint").alias("fatalities"),
    ]


def crash_counts_by_street(f_crash: DataFrame) -> DataFrame:
    """Crashes, injured crashes, injuries and fatalities per street key (NULL included)."""
    return f_crash.groupBy("street_key").agg(*_crash_measures())


def crash_hour_weekday_matrix(f_crash: DataFrame, d_date: DataFrame) -> DataFrame:
    """Crash counts by weekday (Sunday = 1) and hour of day."""
    days = bounded_broadcast(d_date.select(F.col("date_key").alias("crash_date_key"), "day_of_week_sun"),
                             rows_at_most=DATE_ROWS)
    return (
        f_crash.where(F.col("crash_hour_key").isNotNull()).join(days, "crash_date_key")
        .groupBy("day_of_week_sun", "crash_hour_key").agg(F.count(F.lit(1)).alias("crashes"))
    )


def crash_injuries_by_condition(f_crash: DataFrame) -> DataFrame:
    """Share of crashes with injuries by weather and lighting condition."""
    return (
        f_crash.groupBy("weather_condition", "lighting_condition")
        .agg(F.count(F.lit(1)).alias("crashes"), F.count_if(F.col("injuries_total") > 0).alias("injured"))
        .withColumn("injury_rate", F.col("injured") / F.col("crashes"))
    )


def crash_monthly_trend(f_crash: DataFrame) -> DataFrame:
    """Monthly crashes and injuries against the same month a year earlier."""
    monthly = (
        f_crash.where(F.col("crash_date_key").isNotNull())
        .groupBy(month_of("crash_date_key").alias("month"))
        .agg(F.count(F.lit(1)).alias("crashes"),
             F.coalesce(F.sum("injuries_total"), F.lit(0)).cast("bigint").alias("injuries"))
    )
    earlier = monthly.select((F.col("month") + 100).alias("month"), F.col("crashes").alias("prev_year_crashes"))
    return monthly.join(earlier, "month", "left").select(
        "month", "crashes", "injuries", "prev_year_crashes",
        ((F.col("crashes") - F.col("prev_year_crashes")) / F.col("prev_year_crashes")).alias("change"))


def camera_reporting_gaps(f_violation: DataFrame) -> DataFrame:
    """Per camera: first and last reporting day, days reported and calendar days missing between."""
    def as_date(key: str) -> F.Column:
        k = F.col(key)
        return F.make_date(F.floor(k / 10000), F.floor(k / 100) % 100, k % 100)

    spans = (
        f_violation.where(F.col("camera_id").isNotNull() & F.col("violation_date_key").isNotNull())
        .groupBy("camera_id")
        .agg(F.min("violation_date_key").alias("first_date_key"), F.max("violation_date_key").alias("last_date_key"),
             F.count_distinct("violation_date_key").alias("days_reported"))
    )
    span_days = F.datediff(as_date("last_date_key"), as_date("first_date_key")) + 1
    return spans.withColumn("missing_days", (span_days - F.col("days_reported")).cast("bigint"))


def street_risk_scorecard(d_street: DataFrame, f_crash: DataFrame, f_violation: DataFrame, d_camera: DataFrame,
                          f_congestion: DataFrame, d_segment: DataFrame) -> DataFrame:
    """Per street: crashes, camera violations, congestion readings and mean speed.

    Each fact is reduced to one row per street key before the three are combined,
    so only small per-street partial results are shuffled together.
    """
    crashes = f_crash.where(F.col("street_key").isNotNull()).groupBy("street_key").agg(
        F.count(F.lit(1)).alias("crashes"))
    per_camera = f_violation.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("_vrows"), F.sum("violations").alias("_vsum"))
    violations = (
        per_camera.join(bounded_broadcast(d_camera.select("camera_id", "street_key"), materialize=True),
                        "camera_id")
        .where(F.col("street_key").isNotNull())
        .groupBy("street_key").agg(F.sum("_vrows").alias("_vrows"), F.sum("_vsum").alias("_vsum"))
    )
    per_segment = f_congestion.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("_readings"), F.sum("speed").alias("_speed_sum"))
    readings = (
        per_segment.join(bounded_broadcast(d_segment.select("segment_id", "street_key"), materialize=True),
                         "segment_id")
        .groupBy("street_key").agg(F.sum("_readings").alias("_readings"), F.sum("_speed_sum").alias("_speed_sum"))
    )
    zero = F.lit(0).cast("bigint")
    parts = [
        crashes.select("street_key", F.col("crashes").cast("bigint").alias("crashes"), zero.alias("_vrows"),
                       F.lit(None).cast("bigint").alias("_vsum"), zero.alias("_readings"),
                       F.lit(None).cast("bigint").alias("_speed_sum")),
        violations.select("street_key", zero.alias("crashes"), F.col("_vrows").cast("bigint"),
                          F.col("_vsum").cast("bigint"), zero.alias("_readings"),
                          F.lit(None).cast("bigint").alias("_speed_sum")),
        readings.select("street_key", zero.alias("crashes"), zero.alias("_vrows"),
                        F.lit(None).cast("bigint").alias("_vsum"), F.col("_readings").cast("bigint"),
                        F.col("_speed_sum").cast("bigint")),
    ]
    combined = (
        parts[0].unionByName(parts[1]).unionByName(parts[2])
        .groupBy("street_key")
        .agg(F.sum("crashes").alias("crashes"), F.sum("_vrows").alias("_vrows"),
             F.coalesce(F.sum("_vsum"), F.lit(0)).alias("violations"),
             F.sum("_readings").alias("readings"), F.sum("_speed_sum").alias("_speed_sum"))
    )
    names = bounded_broadcast(d_street.select("street_key", "full_street_name"))
    return combined.join(names, "street_key").select(
        "street_key", "full_street_name", F.col("crashes").cast("bigint"), F.col("violations").cast("bigint"),
        F.col("readings").cast("bigint"),
        (F.col("_speed_sum") / F.when(F.col("readings") > 0, F.col("readings"))).alias("avg_speed"))


def segment_speed_changes(f_congestion: DataFrame, min_prev: int = 10) -> DataFrame:
    """Readings whose speed fell to half or less of the segment's previous reading (previous >= 10)."""
    rows = f_congestion.select("segment_id", "timestamp", "speed")
    with_prev = previous_in_sequence(rows, "segment_id", "timestamp", ["timestamp", "speed"])
    return with_prev.where((F.col("prev_speed") >= min_prev) & (F.col("speed") * 2 <= F.col("prev_speed"))).select(
        "segment_id", "timestamp", "prev_timestamp", "prev_speed", "speed")


def segment_rolling_hour_speed(f_congestion: DataFrame, seconds: int = 3600) -> DataFrame:
    """Each reading with the count and mean speed of its segment's readings in the preceding hour."""
    rows = f_congestion.select("record_id", "segment_id", "timestamp", "speed")
    out = trailing_window(rows, "segment_id", "timestamp", seconds,
                          {"readings": F.count(F.lit(1)), "rolling_avg": F.avg("speed")})
    return out.select("record_id", "segment_id", "timestamp", "readings", "rolling_avg")


def slow_speed_episodes(f_congestion: DataFrame, below: int = 10) -> DataFrame:
    """Runs of consecutive readings of a segment all slower than ``below``."""
    found = runs(f_congestion, "segment_id", "timestamp", F.col("speed") < below)
    return found.select("segment_id", F.col("start").alias("start_ts"), F.col("end").alias("end_ts"),
                        F.col("length").alias("readings"))


def crash_fact_preview(f_crash: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent crashes in a repeatable order, numbered 1..n."""
    order = [F.col("crash_timestamp").desc_nulls_last(), F.col("crash_record_id").asc()]
    top = f_crash.select("crash_record_id", "crash_timestamp", "street_key").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "crash_record_id", "crash_timestamp", "street_key")


def approx_distinct_segments_daily(f_congestion: DataFrame, method: str = "pairs", rsd: float = 0.01) -> DataFrame:
    """Readings and distinct segments per day.

    ``method="pairs"`` (the default) counts exactly with two combined aggregates:
    readings are first reduced to one row per (day, segment), which a hot segment
    collapses to a single row per day before the shuffle, and those pairs are
    counted per day.  ``method="hll"`` uses a HyperLogLog sketch instead; it
    keeps constant state per day but can miss by one or two on days with only a
    handful of segments.
    """
    rows = f_congestion.where(F.col("date_key").isNotNull())
    if method == "hll":
        return rows.groupBy("date_key").agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("segment_id", rsd).cast("double").alias("segments_approx"))
    pairs = rows.groupBy("date_key", "segment_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("date_key").agg(
        F.sum("_n").cast("bigint").alias("readings"),
        F.count("segment_id").cast("double").alias("segments_approx"))


def approx_segment_speed_quantiles(f_congestion: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Readings and sketch-based median and 90th-percentile speed per segment."""
    return f_congestion.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("speed", 0.5, accuracy).cast("int").alias("median_speed"),
        F.percentile_approx("speed", 0.9, accuracy).cast("int").alias("p90_speed"),
    )


def top_crash_streets(crashes: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` street names with the most distinct crashes (trimmed, upper-cased names).

    Counts are exact: the (crash, name) pairs are deduplicated with a map-side
    combine and counted per name, which keeps every estimate within any error
    bound at the cost of one shuffle of the pairs.
    """
    name = F.upper(F.trim(F.col("street_name")))
    pairs = crashes.select("crash_record_id", name.alias("street_name")).where(
        F.col("street_name").isNotNull() & (F.col("street_name") != "")).distinct()
    counts = pairs.groupBy("street_name").agg(F.count(F.lit(1)).cast("double").alias("crashes_approx"))
    order = [F.col("crashes_approx").desc(), F.col("street_name").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "street_name", "crashes_approx")


def street_network_components(history: DataFrame) -> DataFrame:
    """Street names grouped into connected networks through segments' from and to streets."""
    def clean(c: str) -> F.Column:
        v = F.upper(F.trim(F.col(c)))
        return F.when(v != "", v)

    links = history.select(clean("street").alias("a"), clean("from_street").alias("b"), clean("to_street").alias("c"))
    edges = (
        links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .unionByName(links.select(F.col("a").alias("src"), F.col("c").alias("dst")))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )
    nodes = (
        links.select(F.explode(F.array("a", "b", "c")).alias("node")).where(F.col("node").isNotNull()).distinct()
    )
    self_loops = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    labels = connected_components(edges.unionByName(self_loops).distinct())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("street"), "component", "component_size")


def violation_monthly_trend(f_violation: DataFrame) -> DataFrame:
    """Monthly violations and reporting cameras per camera type, against the same month a year earlier.

    ``change`` is the relative difference to the previous year's month; it is NULL
    when that month has no row or no violations.
    """
    monthly = (
        f_violation.where(F.col("violation_date_key").isNotNull())
        .groupBy("violation_type", month_of("violation_date_key").alias("month"))
        .agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations"),
             F.count_distinct("camera_id").alias("cameras"))
    )
    earlier = monthly.select("violation_type", (F.col("month") + 100).alias("month"),
                             F.col("violations").alias("prev_year_violations"))
    prev = F.col("prev_year_violations")
    return monthly.join(earlier, ["violation_type", "month"], "left").select(
        "violation_type", "month", "violations", "cameras", "prev_year_violations",
        F.when(prev > 0, (F.col("violations") - prev) / prev).alias("change"))
