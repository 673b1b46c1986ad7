-- Both camera feeds tagged by type, distinct on the raw tuple, with an integer date key.
SELECT camera_id,
  CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS violation_date_key,
  violation_type, violations
FROM (
  SELECT camera_id, try_strptime(violation_date_mmddyyyy, '%m/%d/%Y') AS d, violation_type, violations FROM (
    SELECT camera_id, violation_date_mmddyyyy, 'redlight' AS violation_type, violations FROM redlight_cam
    UNION
    SELECT camera_id, violation_date_mmddyyyy, 'speed', violations FROM speed_cam))
