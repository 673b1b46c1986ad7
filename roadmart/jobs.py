"""Named jobs.  Each takes a session and the root folder of the landed tables and
returns a DataFrame; nothing is collected.

The builders are composed the same way everywhere: the street dimension feeds
the camera and segment dimensions and the crash fact; the congestion fact as
loaded into the mart is deduplicated on its record id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.functions.messages import decode_envelope, decode_feed
from roadmart.plans import audits, crash_context
from roadmart.plans import dimensions as dims
from roadmart.plans import facts
from roadmart.plans import mart
from roadmart.plans import models
from roadmart.plans import reports
from roadmart.plans.mart_store import MartStore
from roadmart.schemas import F_CONGESTION, MART_TABLES
from roadmart.session import stored, work_dir
from roadmart.sources.landed import load_sources, read_source, read_table, source_path
from roadmart.sources.sinks import CsvSink
from roadmart.sources.topics import message_stream
from roadmart.streaming import congestion, feed, loads, producer
from roadmart.streaming.sinks import BatchTable, day_of, insert_only, month_of


def _src(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_source(spark, root, name)


# Dimensions and facts ---------------------------------------------------------------

def street_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Street dimension: every street numbered in raw order, parts trimmed, blank suffix set to ST."""
    return dims.street_dimension(_src(spark, root, "streets"))


def address_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct camera address with its standardised spelling."""
    return dims.standardized_addresses(_src(spark, root, "redlight_cam"), _src(spark, root, "speed_cam"))


def camera_staging(spark: SparkSession, root: str) -> DataFrame:
    """Distinct camera rows of both feeds with standardised, split addresses."""
    return dims.camera_staging(_src(spark, root, "redlight_cam"), _src(spark, root, "speed_cam"))


def camera_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Camera dimension: one row per camera with the street found by address prefix."""
    return dims.camera_dimension(camera_staging(spark, root), street_dimension(spark, root))


def segment_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Segment dimension: road segments with their street; unmatched segments are dropped."""
    return dims.segment_dimension(_src(spark, root, "traffic_hist"), street_dimension(spark, root))


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: every day of 2000-2099 with calendar attributes."""
    return dims.date_dimension(spark)


def hour_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Hour dimension: the 24 hours with 12-hour clock, AM/PM and day or night."""
    return dims.hour_dimension(spark)


def violation_fact(spark: SparkSession, root: str) -> DataFrame:
    """Violation fact: both camera feeds tagged by type, deduplicated, with a date key."""
    return facts.violation_fact(_src(spark, root, "redlight_cam"), _src(spark, root, "speed_cam"))


def congestion_fact(spark: SparkSession, root: str) -> DataFrame:
    """Batch congestion fact: readings with a speed, record id and local date and hour keys."""
    return facts.congestion_fact(_src(spark, root, "traffic_hist"))


def congestion_fact_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The congestion fact as loaded: one row per record id."""
    return facts.dedup_congestion(congestion_fact(spark, root))


def crash_source_conform(spark: SparkSession, root: str) -> DataFrame:
    """The crash extract bound by name to its 29 declared columns."""
    return facts.crash_source(read_table(spark, root, "crashes"))


def crash_fact(spark: SparkSession, root: str) -> DataFrame:
    """Crash fact: one row per crash with time keys and the street found by substring."""
    return facts.crash_fact(read_table(spark, root, "crashes"), street_dimension(spark, root))


# Reports ----------------------------------------------------------------------------

def segment_speed_by_daypart(spark: SparkSession, root: str) -> DataFrame:
    """Average speed per segment by weekday/weekend and day/night."""
    return reports.segment_speed_by_daypart(
        congestion_fact_deduplicated(spark, root), dims.date_dimension(spark), dims.hour_dimension(spark))


def hourly_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """City-wide readings, segments and average speed per hour of day."""
    return reports.hourly_speed_profile(congestion_fact_deduplicated(spark, root))


def _violations(spark: SparkSession, root: str) -> DataFrame:
    return violation_fact(spark, root)


def daily_violations_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Violations, rows and cameras per day and camera type."""
    return reports.daily_violations_by_type(_violations(spark, root))


def top_cameras_by_violations(spark: SparkSession, root: str) -> DataFrame:
    """The ten cameras with the most violations of each type."""
    return reports.top_cameras_by_violations(_violations(spark, root))


def monthly_camera_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations and reporting days per camera, type and month."""
    return reports.monthly_camera_violations(_violations(spark, root))


def violations_by_street(spark: SparkSession, root: str) -> DataFrame:
    """Violations and cameras per resolved street."""
    d_street = street_dimension(spark, root)
    d_camera = dims.camera_dimension(camera_staging(spark, root), d_street)
    return reports.violations_by_street(_violations(spark, root), d_camera, d_street)


def crash_counts_by_street(spark: SparkSession, root: str) -> DataFrame:
    """Crashes, injured crashes, injuries and fatalities per street."""
    return reports.crash_counts_by_street(crash_fact(spark, root))


def crash_hour_weekday_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Crash counts by weekday and hour of day."""
    return reports.crash_hour_weekday_matrix(crash_fact(spark, root), dims.date_dimension(spark))


def crash_injuries_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Share of crashes with injuries by weather and lighting."""
    return reports.crash_injuries_by_condition(crash_fact(spark, root))


def crash_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly crashes and injuries against the same month a year earlier."""
    return reports.crash_monthly_trend(crash_fact(spark, root))


def camera_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per camera: first and last reporting day and the days missing between."""
    return reports.camera_reporting_gaps(_violations(spark, root))


def street_risk_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per street: crashes, camera violations, congestion readings and mean speed."""
    d_street = street_dimension(spark, root)
    history = _src(spark, root, "traffic_hist")
    return reports.street_risk_scorecard(
        d_street,
        facts.crash_fact(read_table(spark, root, "crashes"), d_street),
        _violations(spark, root),
        dims.camera_dimension(camera_staging(spark, root), d_street),
        facts.dedup_congestion(facts.congestion_fact(history)),
        dims.segment_dimension(history, d_street),
    )


def crash_nearest_camera(spark: SparkSession, root: str) -> DataFrame:
    """The enforcement camera nearest to each crash, and its distance."""
    d_street = street_dimension(spark, root)
    return crash_context.crash_nearest_camera(
        facts.crash_fact(read_table(spark, root, "crashes"), d_street),
        dims.camera_dimension(camera_staging(spark, root), d_street))


def crash_speed_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed on each crash's street in the hour before and the hour after it."""
    d_street = street_dimension(spark, root)
    history = _src(spark, root, "traffic_hist")
    return crash_context.crash_speed_impact(
        facts.crash_fact(read_table(spark, root, "crashes"), d_street),
        facts.dedup_congestion(facts.congestion_fact(history)),
        dims.segment_dimension(history, d_street))


def segment_speed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose speed fell to half or less of the segment's previous reading."""
    return reports.segment_speed_changes(congestion_fact_deduplicated(spark, root))


def segment_rolling_hour_speed(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its segment's reading count and mean speed over the last hour."""
    return reports.segment_rolling_hour_speed(congestion_fact_deduplicated(spark, root))


def slow_speed_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive slow readings (below 10) per segment."""
    return reports.slow_speed_episodes(congestion_fact_deduplicated(spark, root))


def crash_fact_preview(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most recent crashes in a repeatable order."""
    return reports.crash_fact_preview(crash_fact(spark, root))


def approx_distinct_segments_daily(spark: SparkSession, root: str) -> DataFrame:
    """Readings and distinct reporting segments per day."""
    return reports.approx_distinct_segments_daily(congestion_fact_deduplicated(spark, root))


def approx_segment_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median and 90th-percentile speed per segment."""
    return reports.approx_segment_speed_quantiles(congestion_fact_deduplicated(spark, root))


def approx_top_crash_streets(spark: SparkSession, root: str) -> DataFrame:
    """The twenty street names with the most crashes."""
    return reports.top_crash_streets(facts.crash_source(read_table(spark, root, "crashes")))


def street_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Street names grouped into connected networks through segment links."""
    return reports.street_network_components(_src(spark, root, "traffic_hist"))


# Audits -----------------------------------------------------------------------------

def blank_suffix_streets(spark: SparkSession, root: str) -> DataFrame:
    """Raw street rows whose suffix is exactly empty."""
    return audits.blank_suffix_streets(_src(spark, root, "streets"))


def street_pattern_search(spark: SparkSession, root: str) -> DataFrame:
    """Raw street rows whose full name matches %SHORE% (case-sensitive)."""
    return audits.street_pattern_search(_src(spark, root, "streets"))


def streets_with_several_suffixes(spark: SparkSession, root: str) -> DataFrame:
    """Direction and name pairs with two or more suffixes."""
    return audits.streets_with_several_suffixes(street_dimension(spark, root))


def camera_street_prefix_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every street each staged camera address matches by prefix."""
    return audits.camera_street_prefix_matches(camera_staging(spark, root), street_dimension(spark, root))


def crash_street_contains_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every street each crash street name matches by substring."""
    return audits.crash_street_contains_matches(
        facts.crash_source(read_table(spark, root, "crashes")), street_dimension(spark, root))


def audit_ambiguous_camera_matches(spark: SparkSession, root: str) -> DataFrame:
    """Cameras whose prefix lookup found several streets, with each candidate."""
    return audits.audit_ambiguous_camera_matches(camera_street_prefix_matches(spark, root))


def audit_ambiguous_crash_matches(spark: SparkSession, root: str) -> DataFrame:
    """Crashes whose substring lookup found several streets, with each candidate."""
    crashes = facts.crash_source(read_table(spark, root, "crashes"))
    matches = audits.crash_street_contains_matches(crashes, street_dimension(spark, root))
    return audits.audit_ambiguous_crash_matches(crashes, matches)


def audit_unmatched_cameras(spark: SparkSession, root: str) -> DataFrame:
    """Cameras whose street could not be resolved."""
    return audits.audit_unmatched_cameras(camera_dimension(spark, root))


def audit_unmatched_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Crashes whose street name matched no street."""
    crashes = facts.crash_source(read_table(spark, root, "crashes"))
    return audits.audit_unmatched_crashes(facts.crash_fact(crashes, street_dimension(spark, root)), crashes)


def orphan_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose camera or segment is missing from its dimension."""
    d_street = street_dimension(spark, root)
    history = _src(spark, root, "traffic_hist")
    return audits.orphan_fact_keys(
        _violations(spark, root),
        dims.camera_dimension(camera_staging(spark, root), d_street),
        facts.dedup_congestion(facts.congestion_fact(history)),
        dims.segment_dimension(history, d_street),
    )


def camera_address_variants(spark: SparkSession, root: str) -> DataFrame:
    """Address spellings of cameras recorded with several."""
    return audits.camera_address_variants(_src(spark, root, "redlight_cam"), _src(spark, root, "speed_cam"))


def segment_attribute_variants(spark: SparkSession, root: str) -> DataFrame:
    """Street texts of segments whose readings disagree."""
    return audits.segment_attribute_variants(_src(spark, root, "traffic_hist"))


def mart_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULL keys and duplicate keys of each keyed mart table."""
    d_street = street_dimension(spark, root)
    history = _src(spark, root, "traffic_hist")
    return audits.mart_key_audit({
        "d_street": (d_street, ("street_key",)),
        "d_camera": (dims.camera_dimension(camera_staging(spark, root), d_street), ("camera_id",)),
        "d_segment": (dims.segment_dimension(history, d_street), ("segment_id",)),
        "d_date": (dims.date_dimension(spark), ("date_key",)),
        "d_hour": (dims.hour_dimension(spark), ("hour_key",)),
        "f_congestion": (facts.congestion_fact(history), ("record_id",)),
        "f_crash": (facts.crash_fact(read_table(spark, root, "crashes"), d_street), ("crash_record_id",)),
    })


def congestion_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Record ids held by several congestion rows."""
    return audits.congestion_duplicate_records(congestion_fact(spark, root))


def cameras_in_both_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Camera ids present in both feeds, with their row counts."""
    return audits.cameras_in_both_feeds(_src(spark, root, "redlight_cam"), _src(spark, root, "speed_cam"))


def violation_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Camera rows whose day text is not a valid MM/dd/yyyy date."""
    return audits.violation_date_rejects(_src(spark, root, "redlight_cam"), _src(spark, root, "speed_cam"))


def distinct_camera_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct camera ids over both feeds."""
    return audits.distinct_camera_count(_src(spark, root, "redlight_cam"), _src(spark, root, "speed_cam"))


def repeated_camera_keys(spark: SparkSession, root: str) -> DataFrame:
    """Camera ids with several staged rows."""
    return audits.repeated_camera_keys(camera_staging(spark, root))


# Live feed and streams ----------------------------------------------------------------

def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_messages")


def _message_path(root: str) -> str:
    return source_path(root, "feed_messages")


def feed_envelope_decode(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages with key and value decoded as text."""
    return decode_envelope(_messages(spark, root)).select(
        "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"), "key", "value")


def feed_json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages flattened into the feed's fields, flagging values that are not JSON objects."""
    return decode_feed(_messages(spark, root), keep=("partition", "offset"))


def live_congestion_fact(spark: SparkSession, root: str) -> DataFrame:
    """Congestion rows of the live feed (no speed filter, NULL counts)."""
    return congestion.live_congestion_fact(_messages(spark, root))


def congestion_reject_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed messages that cannot become a loadable congestion row."""
    return congestion.congestion_rejects(congestion.live_rows(_messages(spark, root)))


def stream_congestion_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into the congestion fact, each record id once, replay-safe."""
    work = work_dir(spark, "congestion-load")
    query = loads.load_congestion(message_stream(spark, _message_path(root)), f"{work}/f_congestion",
                                  f"{work}/rejects", f"{work}/checkpoint")
    loads.finish(query)
    return BatchTable(f"{work}/f_congestion", F_CONGESTION.schema, day_of()).read(spark)


def congestion_upsert_batch(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only merge of the live rows into the loaded congestion fact."""
    work = work_dir(spark, "congestion-upsert")
    target = BatchTable(f"{work}/f_congestion", F_CONGESTION.schema, month_of())
    target.write(congestion_fact_deduplicated(spark, root), 0)
    # Decoding messages costs most: it happens once, before a filter on decoded columns could repeat it.
    rows = stored(congestion.live_rows(_messages(spark, root)).select(*congestion.POSITION, *F_CONGESTION.columns), "live-rows")
    first = congestion.first_in_topic(rows.where(F.col("record_id").isNotNull()), ["record_id"])
    incoming = stored(first.select(*F_CONGESTION.columns), "incoming")
    touched = target.parts_of(incoming)
    target.write(insert_only(incoming, target.before(spark, 1, touched), ["record_id"]), 1)
    return target.read(spark)


def stream_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed keeping each (segment, time) reading once."""
    work = work_dir(spark, "feed-dedup")
    query = loads.dedup_readings(message_stream(spark, _message_path(root)), f"{work}/readings",
                                 f"{work}/checkpoint")
    loads.finish(query)
    return loads.read_readings(spark, f"{work}/readings")


def stream_windowed_segment_speed(spark: SparkSession, root: str) -> DataFrame:
    """Stream ten-minute speed windows per segment with a one-hour lateness bound."""
    work = work_dir(spark, "windowed-speed")
    query = loads.windowed_speed(message_stream(spark, _message_path(root)), f"{work}/windows", f"{work}/checkpoint")
    loads.finish(query)
    return loads.read_windowed_speed(spark, f"{work}/windows")


def stream_current_segment_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream an upserted table of each segment's latest reading."""
    work = work_dir(spark, "segment-state")
    query = loads.segment_state(message_stream(spark, _message_path(root)), f"{work}/state", f"{work}/checkpoint")
    loads.finish(query)
    return loads.read_segment_state(spark, f"{work}/state")


def raw_message_tap(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw topic messages as text."""
    work = work_dir(spark, "message-tap")
    query = loads.tap(message_stream(spark, _message_path(root)), f"{work}/checkpoint", sink="parquet",
                      path=f"{work}/messages")
    loads.finish(query)
    return spark.read.schema("key string, value string").parquet(f"{work}/messages")


def stream_latest_batch_csv(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed, overwriting one CSV file with the latest micro-batch's rows."""
    work = work_dir(spark, "latest-batch")
    query = loads.latest_batch_csv(message_stream(spark, _message_path(root)), f"{work}/latest.csv",
                                   f"{work}/checkpoint")
    loads.finish(query)
    return spark.read.schema(F_CONGESTION.schema).option("header", True).csv(f"{work}/latest.csv")


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_polls")


def feed_records_after_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows newer than the cursor 2024-12-30 12:00:00."""
    return feed.records_after_cursor(_polls(spark, root), "2024-12-30 12:00:00").select(
        "poll_id", "segmentid", "_last_updt", "_traffic")


def latest_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """The newest 10,000 rows of each poll."""
    return feed.latest_per_poll(_polls(spark, root), 10_000).select(
        "poll_id", "rank", "segmentid", "_last_updt", "_traffic")


def feed_incremental_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each new reading once, at its first poll, dropping readings over an hour late."""
    return feed.incremental_readings(_polls(spark, root)).select(
        "segmentid", "last_updt", "first_poll_id", F.col("_traffic").alias("traffic"))


def feed_poll_publish(spark: SparkSession, root: str) -> DataFrame:
    """Run the feed producer over all polls: one JSON message for each new reading."""
    work = work_dir(spark, "producer")
    producer.land_snapshots(_polls(spark, root), f"{work}/snapshots")
    loads.finish(producer.publish(spark, f"{work}/snapshots", f"{work}/topic", f"{work}/published"))
    return producer.published_readings(spark, f"{work}/topic")


def live_feed_to_mart(spark: SparkSession, root: str) -> DataFrame:
    """Poll the feed, publish its new readings, and load them from the topic into the congestion fact."""
    work = work_dir(spark, "live-feed")
    producer.land_snapshots(_polls(spark, root), f"{work}/snapshots")
    loads.finish(producer.publish(spark, f"{work}/snapshots", f"{work}/topic", f"{work}/published"))
    loads.finish(loads.load_first_published(producer.published_stream(spark, f"{work}/topic"), f"{work}/f_congestion",
                                            f"{work}/rejects", f"{work}/loaded"))
    return loads.read_first_published(spark, f"{work}/f_congestion")


def stream_congestion_load_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Load the congestion fact from a topic of several partitions; the copy published first wins."""
    work = work_dir(spark, "partitions-load")
    topic = message_stream(spark, source_path(root, "feed_partitions"))
    loads.finish(loads.load_first_published(topic, f"{work}/f_congestion", f"{work}/rejects", f"{work}/checkpoint"))
    return loads.read_first_published(spark, f"{work}/f_congestion")


def feed_segment_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How stale each segment's estimate is at the last poll."""
    return feed.segment_freshness(_polls(spark, root))


# The whole mart -----------------------------------------------------------------------

def _mart(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return mart.build_mart(spark, load_sources(spark, root))


def load_raw_sources(spark: SparkSession, root: str) -> DataFrame:
    """Load the five landed sources with their declared schemas and register them."""
    return mart.source_summary(load_sources(spark, root))


def batch_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the eight mart tables, bring the stored mart up to date, and count the rows it then has."""
    store = MartStore(spark)
    store.refresh(_mart(spark, root))
    return mart.row_counts({name: store.read(name) for name in MART_TABLES})


def mart_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored mart up to date and export its tables as headerless CSV; row counts read back."""
    store, sink = MartStore(spark), CsvSink(work_dir(spark, "mart-csv"))
    store.refresh(_mart(spark, root))
    for name in MART_TABLES:
        sink.write(store.read(name), name)
    return mart.row_counts({name: sink.read(spark, name, table.schema) for name, table in MART_TABLES.items()})


def mart_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Account for every source row of the three facts."""
    return audits.load_reconciliation(*[_src(spark, root, name) for name in ("redlight_cam", "speed_cam", "traffic_hist", "crashes")])


def mart_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of every mart table against its declared definition."""
    return mart.audit_mart(mart.materialize(_mart(spark, root)))


# Learning jobs ------------------------------------------------------------------------

def crash_injury_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the crash injury model and score every crash."""
    return models.crash_injury_model(crash_fact(spark, root), dims.date_dimension(spark))


def segment_speed_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each segment's speed for the next hours from history and the live feed."""
    rows = congestion.live_rows(_messages(spark, root)).where(
        ~F.col("is_corrupt") & F.col("segment_id").isNotNull() & F.col("timestamp").isNotNull())
    live = congestion.first_in_topic(rows, ["segment_id", "timestamp"]).select("segment_id", "timestamp", "speed")
    return models.segment_speed_forecast(congestion_fact_deduplicated(spark, root), live)


def violation_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly violations per camera type against the same month a year earlier."""
    return reports.violation_monthly_trend(_violations(spark, root))
