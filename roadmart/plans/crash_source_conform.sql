-- The crash extract's 29 declared columns, by name, converted to their declared types.
SELECT crash_record_id, rd_no, crash_date, TRY_CAST(posted_speed_limit AS INTEGER) AS posted_speed_limit,
  traffic_control_device, device_condition, weather_condition, lighting_condition, roadway_surface_cond,
  road_defect, first_crash_type, trafficway_type, TRY_CAST(lane_cnt AS INTEGER) AS lane_cnt, report_type,
  crash_type, damage, street_no, street_name, TRY_CAST(num_units AS INTEGER) AS num_units, most_severe_injury,
  TRY_CAST(injuries_total AS INTEGER) AS injuries_total, TRY_CAST(injuries_fatal AS INTEGER) AS injuries_fatal,
  TRY_CAST(injuries_incapacitating AS INTEGER) AS injuries_incapacitating,
  TRY_CAST(injuries_non_incapacitating AS INTEGER) AS injuries_non_incapacitating,
  TRY_CAST(injuries_reported_not_evident AS INTEGER) AS injuries_reported_not_evident,
  TRY_CAST(injuries_no_indication AS INTEGER) AS injuries_no_indication,
  TRY_CAST(injuries_unknown AS INTEGER) AS injuries_unknown,
  TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude
FROM crashes
