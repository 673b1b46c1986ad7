"""Per-entity sequence operators that stay balanced when one entity is huge.

A window partitioned only by entity sends all of an entity's rows to one task;
when one road segment holds a large share of all readings, that task becomes
the whole job.  These operators partition by (entity, bucket) instead, where the
bucket is a coarse, order-preserving slice of the sequence (the calendar day of
the reading), and carry what crosses a bucket boundary through a small table
with one row per (entity, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, without any zone conversion."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def day_bucket(ts: Column) -> Column:
    """The calendar day of a timestamp, used as the default bucket."""
    return ts.cast("date")


def previous_in_sequence(df: DataFrame, entity: str, order: str, cols: Sequence[str],
                         bucket: Column | None = None, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` for each column: the value of the entity's previous row in ``order``.

    ``order`` must be unique within an entity and ``bucket`` non-decreasing in it.
    Inside a bucket the previous row comes from a lag; the first row of a bucket
    takes the last row of the entity's nearest earlier non-empty bucket.  Both the
    rows and the per-bucket summary derive from the same windowed pass, so the
    input is shuffled once.
    """
    d = df.withColumn(_BUCKET, bucket if bucket is not None else day_bucket(F.col(order)))
    w = Window.partitionBy(entity, _BUCKET).orderBy(order)
    local = d.withColumn("_pos", F.row_number().over(w)).withColumns(
        {prefix + c: F.lag(c).over(w) for c in cols})
    last = local.groupBy(entity, _BUCKET).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_last"))
    carry = last.select(
        entity, _BUCKET, F.lag("_last").over(Window.partitionBy(entity).orderBy(_BUCKET)).alias("_carry"))
    joined = local.join(carry, [entity, _BUCKET], "left")
    return joined.withColumns(
        {prefix + c: F.when(F.col("_pos") == 1, F.col("_carry")[c]).otherwise(F.col(prefix + c)) for c in cols}
    ).drop("_pos", "_carry", _BUCKET)


def trailing_window(df: DataFrame, entity: str, order: str, seconds: int, aggs: dict[str, Column]) -> DataFrame:
    """Add aggregates over the entity's rows with time in [t - seconds, t] for each row at time t.

    Rows are bucketed by day; a row in the last ``seconds`` of its day is also
    copied, as context only, into the next day's bucket, so each bucket sees
    everything its rows' windows need.  ``seconds`` may be at most one day.
    """
    if not 0 <= seconds <= 86400:
        raise ValueError("trailing windows longer than a day are not supported")
    ts = F.col(order)
    day = day_bucket(ts)
    next_day = F.date_add(day, 1)
    late = ts >= next_day.cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    buckets = F.when(late, F.array(day, next_day)).otherwise(F.array(day))
    both = df.withColumn(_BUCKET, F.explode(buckets)).withColumns(
        {"_native": F.col(_BUCKET) == day, "_us": epoch_micros(ts)})
    w = Window.partitionBy(entity, _BUCKET).orderBy("_us").rangeBetween(-seconds * 1_000_000, 0)
    return (
        both.withColumns({name: agg.over(w) for name, agg in aggs.items()})
        .where(F.col("_native"))
        .drop(_BUCKET, "_native", "_us")
    )


def runs(df: DataFrame, entity: str, order: str, flag: Column, bucket: Column | None = None) -> DataFrame:
    """Maximal runs of consecutive rows (per entity, in ``order``) on which ``flag`` holds.

    Returns ``entity, start, end, length`` per run.  A row starts a run when it is
    flagged and its predecessor is not (or it has none); every flagged row belongs
    to the run of the latest start at or before it.  One windowed pass per
    (entity, bucket) finds the starts inside each bucket; a small table with one
    row per (entity, bucket) decides whether each bucket's first row starts a run
    and which earlier start carries into the bucket.
    """
    d = df.select(entity, order, F.coalesce(flag, F.lit(False)).alias("_flag")).withColumn(
        _BUCKET, bucket if bucket is not None else day_bucket(F.col(order)))
    w = Window.partitionBy(entity, _BUCKET).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = (
        d.withColumns({"_pos": F.row_number().over(w), "_prev": F.lag("_flag").over(w)})
        .withColumn("_lstart", F.when(F.col("_flag") & (F.col("_pos") > 1) & ~F.col("_prev"), F.col(order)))
        .withColumn("_lrun", F.max("_lstart").over(upto))
    )
    summary = local.groupBy(entity, _BUCKET).agg(
        F.min_by("_flag", F.col(order)).alias("_first_flag"), F.max_by("_flag", F.col(order)).alias("_last_flag"),
        F.min(order).alias("_first_ts"), F.max("_lstart").alias("_max_lstart"))
    by_bucket = Window.partitionBy(entity).orderBy(_BUCKET)
    first_start = F.when(F.col("_first_flag") & ~F.coalesce(F.lag("_last_flag").over(by_bucket), F.lit(False)),
                         F.col("_first_ts"))
    carry = (
        summary.withColumn("_fstart", first_start)
        .withColumn("_best", F.greatest("_fstart", "_max_lstart"))
        .withColumn("_carry", F.max("_best").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
        .select(entity, _BUCKET, "_fstart", "_carry")
    )
    tagged = local.join(carry, [entity, _BUCKET], "left").withColumn(
        "_run", F.greatest("_lrun", "_fstart", "_carry"))
    return (
        tagged.where(F.col("_flag")).groupBy(entity, "_run")
        .agg(F.max(order).alias("end"), F.count(F.lit(1)).alias("length"))
        .select(entity, F.col("_run").alias("start"), "end", "length")
    )
