"""Learning jobs over the mart: crash injury risk and short-term segment speed forecasts.

Both are plain Spark jobs: the injury model is a Spark ML pipeline (distributed
fitting through tree aggregation), and the speed forecast is a seasonal profile
built with grouped aggregates plus a recent-level correction from the live feed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.operators.relational import bounded_broadcast
from roadmart.plans.dimensions import DATE_ROWS
from roadmart.session import work_dir

# Crash conditions used as categorical features.  Crash type and most severe injury
# are left out: they record the outcome the model predicts.
CATEGORICAL = [
    "weather_condition", "lighting_condition", "roadway_surface_cond", "road_defect", "first_crash_type",
    "trafficway_type", "traffic_control_device", "device_condition",
]
# Weather and light act together (rain in the dark is worse than either), so their
# combination is a feature of its own.
CROSSED = [("weather_condition", "lighting_condition")]
NUMERIC = ["posted_speed_limit", "num_units", "crash_hour_key", "day_of_week", "street_bucket"]
HOLDOUT_BUCKETS = 5  # one crash in five, chosen by a hash of its id, is held out


def crash_features(f_crash: DataFrame, d_date: DataFrame) -> DataFrame:
    """Model inputs per crash: conditions, time, place and the label (injuries above zero)."""
    days = bounded_broadcast(d_date.select(F.col("date_key").alias("crash_date_key"),
                                           F.col("day_of_week_sun").alias("day_of_week")), rows_at_most=DATE_ROWS)
    return f_crash.join(days, "crash_date_key", "left").select(
        "crash_record_id",
        *[F.coalesce(F.col(c), F.lit("UNKNOWN")).alias(c) for c in CATEGORICAL],
        *[F.concat_ws("|", F.coalesce(F.col(a), F.lit("UNKNOWN")), F.coalesce(F.col(b), F.lit("UNKNOWN")))
          .alias(f"{a}_x_{b}") for a, b in CROSSED],
        F.coalesce(F.col("posted_speed_limit"), F.lit(0)).cast("double").alias("posted_speed_limit"),
        F.coalesce(F.col("num_units"), F.lit(0)).cast("double").alias("num_units"),
        F.coalesce(F.col("crash_hour_key"), F.lit(-1)).cast("double").alias("crash_hour_key"),
        F.coalesce(F.col("day_of_week"), F.lit(0)).cast("double").alias("day_of_week"),
        F.coalesce(F.col("street_key") % 64, F.lit(-1)).cast("double").alias("street_bucket"),
        F.when(F.col("injuries_total").isNotNull(), (F.col("injuries_total") > 0).cast("double")).alias("label"),
        (F.abs(F.xxhash64("crash_record_id")) % HOLDOUT_BUCKETS == 0).alias("holdout"),
    )


def injury_pipeline() -> Pipeline:
    categorical = CATEGORICAL + [f"{a}_x_{b}" for a, b in CROSSED]
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    return Pipeline(stages=[
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01),
    ])


def crash_injury_model(f_crash: DataFrame, d_date: DataFrame) -> DataFrame:
    """Fit on the labelled, non-held-out crashes and score every crash.

    Returns ``crash_record_id, injured, injury_probability, predicted, holdout``;
    ``injured`` is NULL where the injury count is unknown.
    """
    features = crash_features(f_crash, d_date).persist()
    train = features.where(F.col("label").isNotNull() & ~F.col("holdout"))
    # A fitted model holds its training summary and with it the session, which can't be sent to tasks
    # once the session has observed a metric.  A stored model has no summary.
    folder = f"{work_dir(f_crash.sparkSession, 'injury-model')}/model"
    injury_pipeline().fit(train).save(folder)
    model = PipelineModel.load(folder)
    scored = model.transform(features)
    return scored.select(
        "crash_record_id",
        F.col("label").cast("int").alias("injured"),
        vector_to_array("probability")[1].alias("injury_probability"),
        F.col("prediction").cast("int").alias("predicted"),
        "holdout",
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out labelled crashes."""
    rows = scored.where(F.col("holdout") & F.col("injured").isNotNull()).select(
        F.col("injured").cast("double").alias("label"), F.col("injury_probability").alias("rawPrediction"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(rows)


def speed_profile(f_congestion: DataFrame) -> DataFrame:
    """Mean speed and reading count per segment, weekday (Sunday = 1) and hour: the seasonal baseline."""
    return (
        f_congestion.where(F.col("timestamp").isNotNull())
        .groupBy("segment_id", F.dayofweek("timestamp").alias("day_of_week"), F.hour("timestamp").alias("hour"))
        .agg(F.avg("speed").alias("baseline_speed"), F.count(F.lit(1)).alias("history_readings"))
    )


def with_baseline(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """``rows`` with the ``baseline_speed`` of their ``segment_id, day_of_week, hour`` and its ``history_readings``.

    Without readings at that weekday and hour, the baseline is the segment's mean at that hour, then its
    mean at all hours, then the mean of all segments.
    """
    mean = F.sum(F.col("baseline_speed") * F.col("history_readings")) / F.sum("history_readings")
    by_hour = profile.groupBy("segment_id", "hour").agg(mean.alias("_at_hour"))
    by_segment = profile.groupBy("segment_id").agg(mean.alias("_of_segment"))
    return (rows.join(profile, ["segment_id", "day_of_week", "hour"], "left")
            .join(by_hour, ["segment_id", "hour"], "left").join(by_segment, "segment_id", "left")
            .withColumns({
                "baseline_speed": F.coalesce("baseline_speed", "_at_hour", "_of_segment", profile.select(mean).scalar()),
                "history_readings": F.coalesce("history_readings", F.lit(0))})
            .drop("_at_hour", "_of_segment"))


def segment_speed_forecast(f_congestion: DataFrame, live: DataFrame, horizon_hours: int = 6,
                           recent: int = 6, decay: float = 0.5) -> DataFrame:
    """Forecast each segment's speed for the hours after its latest live reading.

    ``live`` holds deduplicated live readings (``segment_id, timestamp, speed``).
    The forecast for hour ``h`` ahead is the baseline of that weekday and hour
    (see ``with_baseline``) plus the mean deviation of the segment's last ``recent`` valid live
    readings from their own baselines, shrunk by ``decay**h``.  Segments without
    live readings are forecast from their baseline after the latest history reading.
    """
    profile = speed_profile(f_congestion)
    valid = live.where((F.col("speed") >= 0) & F.col("timestamp").isNotNull()).select(
        "segment_id", "timestamp", "speed",
        F.dayofweek("timestamp").alias("day_of_week"), F.hour("timestamp").alias("hour"))
    ranked = with_baseline(valid, profile).withColumn(
        "_n", F.row_number().over(Window.partitionBy("segment_id").orderBy(F.col("timestamp").desc())))
    residual = ranked.where(F.col("_n") <= recent).groupBy("segment_id").agg(
        F.avg(F.col("speed") - F.col("baseline_speed")).alias("residual"),
        F.max("timestamp").alias("as_of"))
    history_end = f_congestion.groupBy("segment_id").agg(F.max("timestamp").alias("history_end"))
    anchors = history_end.join(residual, "segment_id", "full").select(
        "segment_id", F.greatest("as_of", "history_end").alias("as_of"),
        F.coalesce("residual", F.lit(0.0)).alias("residual"))
    steps = anchors.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("horizon"))
    past_the_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute("as_of"), F.extract(F.lit("SECOND"), "as_of"))
    ahead = steps.withColumn(
        "forecast_hour", F.col("as_of") - past_the_hour + F.make_dt_interval(F.lit(0), F.col("horizon"))).withColumns({
            "day_of_week": F.dayofweek("forecast_hour"), "hour": F.hour("forecast_hour")})
    return with_baseline(ahead, profile).select(
        "segment_id", "as_of", "forecast_hour", F.col("horizon").cast("int"),
        "baseline_speed",
        (F.col("baseline_speed") + F.col("residual") * F.pow(F.lit(decay), F.col("horizon"))).alias("forecast_speed"),
        "history_readings",
    )
