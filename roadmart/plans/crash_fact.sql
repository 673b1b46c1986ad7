-- One row per crash with time keys and the lowest street key whose full name contains the
-- upper-cased street name; ties go to the other columns.
WITH c AS (
  SELECT *, try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM {{crash_source_conform}}
), d AS ({{street_dimension}}),
names AS (
  SELECT x.n, min(d.street_key) AS street_key
  FROM (SELECT DISTINCT upper(street_name) AS n FROM c) x
  JOIN d ON x.n <> '' AND contains(d.full_street_name, x.n)
  GROUP BY x.n
), m AS (
  SELECT c.crash_record_id, c.rd_no AS report_number, CAST(c.ts AS TIMESTAMP) AS crash_timestamp,
    CAST(year(c.ts) * 10000 + month(c.ts) * 100 + day(c.ts) AS INTEGER) AS crash_date_key,
    CAST(hour(c.ts) AS INTEGER) AS crash_hour_key,
    c.posted_speed_limit, c.traffic_control_device, c.device_condition, c.weather_condition, c.lighting_condition,
    c.roadway_surface_cond, c.road_defect, c.first_crash_type, c.trafficway_type, c.lane_cnt, c.report_type,
    c.crash_type, c.damage, c.street_no, names.street_key, c.num_units, c.most_severe_injury, c.injuries_total,
    c.injuries_fatal, c.injuries_incapacitating, c.injuries_non_incapacitating, c.injuries_reported_not_evident,
    c.injuries_no_indication, c.injuries_unknown, c.latitude, c.longitude
  FROM c LEFT JOIN names ON names.n = upper(c.street_name)
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY crash_record_id ORDER BY street_key ASC NULLS LAST,
    report_number ASC NULLS LAST, crash_timestamp ASC NULLS LAST, crash_date_key ASC NULLS LAST,
    crash_hour_key ASC NULLS LAST, posted_speed_limit ASC NULLS LAST, traffic_control_device ASC NULLS LAST,
    device_condition ASC NULLS LAST, weather_condition ASC NULLS LAST, lighting_condition ASC NULLS LAST,
    roadway_surface_cond ASC NULLS LAST, road_defect ASC NULLS LAST, first_crash_type ASC NULLS LAST,
    trafficway_type ASC NULLS LAST, lane_cnt ASC NULLS LAST, report_type ASC NULLS LAST, crash_type ASC NULLS LAST,
    damage ASC NULLS LAST, street_no ASC NULLS LAST, num_units ASC NULLS LAST, most_severe_injury ASC NULLS LAST,
    injuries_total ASC NULLS LAST, injuries_fatal ASC NULLS LAST, injuries_incapacitating ASC NULLS LAST,
    injuries_non_incapacitating ASC NULLS LAST, injuries_reported_not_evident ASC NULLS LAST,
    injuries_no_indication ASC NULLS LAST, injuries_unknown ASC NULLS LAST, latitude ASC NULLS LAST,
    longitude ASC NULLS LAST) AS rn
  FROM m) WHERE rn = 1
