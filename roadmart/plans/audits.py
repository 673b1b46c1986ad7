"""Audits of the sources and the mart: lookups, orphans, variants, keys and rejects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.temporal import parse_date
from roadmart.operators.lookup import prefix_candidates, substring_candidates, theta_matches
from roadmart.operators.quality import audit_ambiguous, audit_unmatched, audit_variants, key_audit
from roadmart.operators.relational import bounded_broadcast, repeated_keys, tag_and_pad
from roadmart.plans.facts import congestion_fact


def blank_suffix_streets(streets: DataFrame) -> DataFrame:
    """Raw street rows whose suffix is exactly the empty string (the ones defaulted to ST)."""
    return streets.where(F.col("suffix") == F.lit(""))


def street_pattern_search(streets: DataFrame, pattern: str = "%SHORE%") -> DataFrame:
    """Raw street rows whose full name matches a case-sensitive LIKE pattern."""
    return streets.where(F.col("full_street_name").like(pattern))


def streets_with_several_suffixes(d_street: DataFrame) -> DataFrame:
    """Direction and name pairs that exist with two or more distinct suffixes."""
    return (
        d_street.groupBy("direction", "street")
        .agg(F.count_distinct("suffix").alias("suffixes"), F.count(F.lit(1)).alias("streets"),
             F.min("suffix").alias("first_suffix"))
        .where(F.col("suffixes") >= 2)
    )


def camera_street_prefix_matches(staged: DataFrame, d_street: DataFrame) -> DataFrame:
    """Every street each staged camera's street part is a prefix of (NULL key when none)."""
    probes = staged.select("camera_id", "street_name").distinct()
    candidates = prefix_candidates(d_street, "full_street_name", "street_key")
    return theta_matches(probes, F.col("street_name"), candidates, "street_key").select(
        "camera_id", "street_name", "street_key").distinct()


def crash_street_contains_matches(crashes: DataFrame, d_street: DataFrame) -> DataFrame:
    """Every street whose full name contains each distinct crash street name, upper-cased."""
    names = crashes.select("street_name").where(F.col("street_name").isNotNull()).distinct()
    candidates = substring_candidates(d_street, "full_street_name", "street_key")
    return theta_matches(names, F.upper("street_name"), candidates, "street_key").select("street_name", "street_key")


def audit_ambiguous_camera_matches(matches: DataFrame) -> DataFrame:
    """Cameras whose prefix lookup found two or more streets, one row per candidate street."""
    pairs = matches.where(F.col("street_key").isNotNull()).groupBy("camera_id", "street_key").agg(
        F.min("street_name").alias("street_name"))
    return audit_ambiguous(pairs, "camera_id", "street_key").select("camera_id", "street_name", "street_key",
                                                                    "matches")


def audit_ambiguous_crash_matches(crashes: DataFrame, matches: DataFrame) -> DataFrame:
    """Crashes whose substring lookup found two or more streets, one row per candidate street.

    Only distinct (crash, name) pairs meet the match table, and only names that
    matched something take part.
    """
    hits = matches.where(F.col("street_key").isNotNull())
    names = crashes.select("crash_record_id", "street_name").distinct()
    pairs = names.join(bounded_broadcast(hits, materialize=True), "street_name").select(
        "crash_record_id", "street_key").distinct()
    return audit_ambiguous(pairs, "crash_record_id", "street_key").select("crash_record_id", "street_key", "matches")


def audit_unmatched_cameras(d_camera: DataFrame) -> DataFrame:
    """Cameras whose street could not be resolved."""
    return audit_unmatched(d_camera, "street_key").select("camera_id", "type", "address")


def audit_unmatched_crashes(f_crash: DataFrame, crashes: DataFrame) -> DataFrame:
    """Crashes whose street name matched no street, with their smallest raw street name."""
    unmatched = audit_unmatched(f_crash, "street_key").select("crash_record_id")
    names = crashes.groupBy("crash_record_id").agg(F.min("street_name").alias("street_name"))
    return unmatched.join(names, "crash_record_id", "left")


def orphan_fact_keys(f_violation: DataFrame, d_camera: DataFrame, f_congestion: DataFrame,
                     d_segment: DataFrame) -> DataFrame:
    """Fact rows whose dimension key is NULL or has no dimension row, counted per key value."""
    def orphans(fact: DataFrame, fk: str, dim: DataFrame, label: str) -> DataFrame:
        counted = fact.groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
        lost = audit_unmatched(counted, fk, bounded_broadcast(dim.select(fk), materialize=True), fk)
        return lost.select(F.lit(label).alias("fact"), F.col(fk).cast("string").alias("key_value"), "rows")

    return orphans(f_violation, "camera_id", d_camera, "f_violation").unionByName(
        orphans(f_congestion, "segment_id", d_segment, "f_congestion"))


def camera_address_variants(redlight: DataFrame, speed: DataFrame) -> DataFrame:
    """Raw address spellings of cameras recorded with two or more, with row counts."""
    both = redlight.select("camera_id", "address").unionByName(speed.select("camera_id", "address"))
    return audit_variants(both, "camera_id", "address")


def segment_attribute_variants(history: DataFrame) -> DataFrame:
    """Street texts of segments whose readings disagree, with reading counts."""
    return audit_variants(history, "segment_id", "street", name="readings")


def mart_key_audit(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Rows, NULL keys and duplicated keys of each keyed mart table."""
    parts = [key_audit(df, key).select(F.lit(name).alias("table_name"), "*") for name, (df, key) in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def congestion_duplicate_records(fact: DataFrame) -> DataFrame:
    """Record ids held by two or more congestion rows, with their number of distinct rows."""
    everything = F.struct(*[F.col(c) for c in fact.columns])
    return (
        fact.where(F.col("record_id").isNotNull()).groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(everything).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def cameras_in_both_feeds(redlight: DataFrame, speed: DataFrame) -> DataFrame:
    """Camera ids present in both feeds with their row counts in each."""
    red = redlight.groupBy("camera_id").agg(F.count(F.lit(1)).alias("redlight_rows"))
    spd = speed.groupBy("camera_id").agg(F.count(F.lit(1)).alias("speed_rows"))
    return red.join(spd, "camera_id").where(F.col("camera_id").isNotNull())


def violation_date_rejects(redlight: DataFrame, speed: DataFrame) -> DataFrame:
    """Camera rows whose day text is NULL or not a valid MM/dd/yyyy date."""
    cols = ["violation_type", "camera_id", "violation_date_mmddyyyy", "violations"]
    rows = tag_and_pad(redlight, {"violation_type": "redlight"}).select(*cols).unionByName(
        tag_and_pad(speed, {"violation_type": "speed"}).select(*cols))
    return rows.where(parse_date(F.col("violation_date_mmddyyyy")).isNull())


def distinct_camera_count(redlight: DataFrame, speed: DataFrame) -> DataFrame:
    """Number of distinct non-NULL camera ids over both feeds."""
    ids = redlight.select("camera_id").unionByName(speed.select("camera_id"))
    return ids.agg(F.count_distinct("camera_id").alias("cameras"))


def repeated_camera_keys(staged: DataFrame) -> DataFrame:
    """Camera ids with two or more staged rows."""
    return repeated_keys(staged, "camera_id")


def load_account(source: DataFrame, name: str, key: list[str], left_out: Column | None = None) -> DataFrame:
    """What became of a source's rows on the way into a fact: ``source, outcome, rows``.

    ``left_out`` names why a row can't be loaded, and is NULL for one that can.  Of these, one per ``key``
    (NULL equals NULL) is ``loaded`` and the others are ``duplicate``.
    """
    reason = F.lit(None).cast("string") if left_out is None else left_out
    rows = source.select(reason.alias("reason"), *key)
    # Rows that were left out need no key, so they are counted before they move.
    per_key = rows.groupBy("reason", *[F.when(F.col("reason").isNull(), F.col(k)).alias(k) for k in key]).agg(
        F.count(F.lit(1)).alias("n"))
    counts = per_key.groupBy("reason").agg(F.count(F.lit(1)).alias("keys"), F.sum("n").alias("n"))
    outcomes = F.when(F.col("reason").isNotNull(), F.array(F.struct(F.col("reason").alias("outcome"), F.col("n").alias("rows")))).otherwise(
        F.array(F.struct(F.lit("loaded").alias("outcome"), F.col("keys").alias("rows")),
                F.struct(F.lit("duplicate").alias("outcome"), (F.col("n") - F.col("keys")).alias("rows"))))
    return counts.select(F.lit(name).alias("source"), F.inline(outcomes)).where("rows > 0")


def load_reconciliation(redlight: DataFrame, speed: DataFrame, history: DataFrame, crashes: DataFrame) -> DataFrame:
    """Every row of the facts' sources accounted for: loaded, a duplicate, or left out and why."""
    readings = congestion_fact(history, drop_missing=False)
    no_speed = F.when(F.coalesce(F.col("speed") <= -1, F.lit(True)), "no_speed").when(F.col("record_id").isNull(), "no_record_id")
    violation = ["camera_id", "violation_date_mmddyyyy", "violations"]
    return reduce(DataFrame.unionByName, [
        load_account(readings, "traffic_hist", ["record_id"], no_speed), load_account(redlight, "redlight_cam", violation),
        load_account(speed, "speed_cam", violation), load_account(crashes, "crashes", ["crash_record_id"])])
