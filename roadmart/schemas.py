"""Declared schemas of the landed sources, the live feed and the mart tables.

Schemas are written as plain ``name type`` lists and turned into Spark
``StructType`` objects.  The mart contracts also carry what the relational
sink declares about each table (primary key, NOT NULL columns, 16-bit integer
columns and bounded text lengths), which the quality audits check before a
load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def struct(spec: str) -> T.StructType:
    """Build a nullable ``StructType`` from ``"a string, b int, ..."``."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split(None, 1)
        fields.append(T.StructField(name.strip(), _TYPES[kind.strip()], True))
    return T.StructType(fields)


# Landed sources.  The four CSV extracts with a fixed schema are bound by position;
# the crash extract is bound by column name and keeps only these 29 columns.
STREETS = struct(
    "full_street_name string, direction string, street string, suffix string, "
    "suffix_direction string, min_address int, max_address int"
)
REDLIGHT_CAM = struct(
    "intersection string, camera_id string, address string, violation_date_mmddyyyy string, "
    "violations int, x_coordinate double, y_coordinate double, latitude double, longitude double, "
    "location string"
)
SPEED_CAM = struct(
    "address string, camera_id string, violation_date_mmddyyyy string, violations int, "
    "x_coordinate double, y_coordinate double, latitude double, longitude double, location string"
)
TRAFFIC_HIST = struct(
    "time string, segment_id bigint, speed int, street string, direction string, from_street string, "
    "to_street string, length double, street_heading string, comments string, bus_count int, "
    "message_count int, hour int, day_of_week int, month int, record_id string, start_latitude double, "
    "start_longitude double, end_latitude double, end_longitude double, start_location string, "
    "end_location string"
)
CRASHES = struct(
    "crash_record_id string, rd_no string, crash_date string, posted_speed_limit int, "
    "traffic_control_device string, device_condition string, weather_condition string, "
    "lighting_condition string, roadway_surface_cond string, road_defect string, first_crash_type string, "
    "trafficway_type string, lane_cnt int, report_type string, crash_type string, damage string, "
    "street_no string, street_name string, num_units int, most_severe_injury string, injuries_total int, "
    "injuries_fatal int, injuries_incapacitating int, injuries_non_incapacitating int, "
    "injuries_reported_not_evident int, injuries_no_indication int, injuries_unknown int, "
    "latitude double, longitude double"
)

# Sources bound by position (fixed CSV layouts) and by name (the crash extract).
SOURCE_SCHEMAS = {
    "streets": STREETS,
    "redlight_cam": REDLIGHT_CAM,
    "speed_cam": SPEED_CAM,
    "traffic_hist": TRAFFIC_HIST,
    "crashes": CRASHES,
}
BOUND_BY_NAME = {"crashes"}

# One live-feed record: every field is kept as text, whatever its JSON type.
FEED_FIELDS = [
    "segmentid", "street", "_direction", "_fromst", "_tost", "_length", "_strheading",
    "_comments", "start_lon", "_lif_lat", "_lit_lon", "_lit_lat", "_traffic", "_last_updt",
]
FEED_RECORD = struct(", ".join(f"{name} string" for name in FEED_FIELDS))

# Message-bus envelope, the shape a topic source returns.
MESSAGE = struct(
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp_ntz, timestamp_type int"
)

# Snapshots of the polled feed.
FEED_POLLS = struct(
    "poll_id bigint, polled_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in FEED_FIELDS)
)


@dataclass(frozen=True)
class MartTable:
    """A mart table's declared columns plus what the sink enforces on them."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    small_ints: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


D_STREET = MartTable(
    "d_street",
    struct(
        "street_key int, direction string, street string, suffix string, suffix_direction string, "
        "full_street_name string, min_address int, max_address int"
    ),
    key=("street_key",),
    not_null=("street_key",),
    small_ints=("street_key", "min_address", "max_address"),
)
D_CAMERA = MartTable(
    "d_camera",
    struct(
        "camera_id string, type string, red_light_intersection string, address string, "
        "street_key int, latitude double, longitude double"
    ),
    key=("camera_id",),
    not_null=("camera_id",),
    small_ints=("street_key",),
)
D_SEGMENT = MartTable(
    "d_segment",
    struct(
        "segment_id bigint, street_key int, street_heading string, street string, street_name string, "
        "direction string, from_street string, to_street string, length double, start_latitude double, "
        "start_longitude double, end_latitude double, end_longitude double"
    ),
    key=("segment_id",),
    not_null=("segment_id",),
    small_ints=("segment_id", "street_key"),
)
D_DATE = MartTable(
    "d_date",
    struct(
        "date_key int, date_alternate_key date, calendar_year int, calendar_month string, "
        "month_of_year int, calendar_day string, day_of_week_sun int, day_of_week_mon int, "
        "is_week_day string, day_of_month int, is_last_day_of_month string, day_of_year int, "
        "week_of_year_iso int, quarter_of_year int"
    ),
    key=("date_key",),
    not_null=("date_key",),
    small_ints=(
        "calendar_year", "month_of_year", "day_of_week_sun", "day_of_week_mon", "day_of_month",
        "day_of_year", "week_of_year_iso", "quarter_of_year",
    ),
    max_lengths={"calendar_month": 10, "calendar_day": 10, "is_week_day": 1, "is_last_day_of_month": 1},
)
D_HOUR = MartTable(
    "d_hour",
    struct("hour_key int, meridiem_hour int, meridiem_suffix string, day_night string"),
    key=("hour_key",),
    not_null=("hour_key",),
    small_ints=("hour_key", "meridiem_hour"),
    max_lengths={"meridiem_suffix": 2, "day_night": 6},
)
F_VIOLATION = MartTable(
    "f_violation",
    struct("camera_id string, violation_date_key int, violation_type string, violations int"),
    small_ints=("violations",),
)
F_CONGESTION = MartTable(
    "f_congestion",
    struct(
        "record_id string, segment_id bigint, timestamp timestamp_ntz, gmtts_str string, speed int, "
        "bus_count int, message_count int, date_key int, hour_key int"
    ),
    key=("record_id",),
    not_null=("record_id",),
    small_ints=("segment_id", "speed", "bus_count", "message_count"),
)
F_CRASH = MartTable(
    "f_crash",
    struct(
        "crash_record_id string, report_number string, crash_timestamp timestamp_ntz, "
        "crash_date_key int, crash_hour_key int, posted_speed_limit int, traffic_control_device string, "
        "device_condition string, weather_condition string, lighting_condition string, "
        "roadway_surface_cond string, road_defect string, first_crash_type string, "
        "trafficway_type string, lane_cnt int, report_type string, crash_type string, damage string, "
        "street_no string, street_key int, num_units int, most_severe_injury string, "
        "injuries_total int, injuries_fatal int, injuries_incapacitating int, "
        "injuries_non_incapacitating int, injuries_reported_not_evident int, "
        "injuries_no_indication int, injuries_unknown int, latitude double, longitude double"
    ),
    key=("crash_record_id",),
    not_null=("crash_record_id",),
    small_ints=(
        "crash_hour_key", "posted_speed_limit", "street_key", "num_units", "injuries_total",
        "injuries_fatal", "injuries_incapacitating", "injuries_non_incapacitating",
        "injuries_reported_not_evident", "injuries_no_indication", "injuries_unknown",
    ),
)

MART_TABLES = {
    t.name: t
    for t in (D_STREET, D_CAMERA, D_SEGMENT, D_DATE, D_HOUR, F_VIOLATION, F_CONGESTION, F_CRASH)
}

# Range of the sink's 16-bit integer columns.
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
