-- Each source row's outcome; of the rows that share a key, the first is loaded.
SELECT source, outcome, count(*) AS rows FROM (
  SELECT 'traffic_hist' AS source, CASE
      WHEN speed IS NULL OR speed <= -1 THEN 'no_speed'
      WHEN t IS NULL THEN 'no_record_id'
      WHEN row_number() OVER (PARTITION BY speed > -1, segment_id, strftime(t, '%Y%m%d%H%M')) = 1 THEN 'loaded'
      ELSE 'duplicate' END AS outcome
  FROM (SELECT *, try_strptime(time, '%m/%d/%Y %I:%M:%S %p') AS t FROM traffic_hist)
  UNION ALL
  SELECT 'redlight_cam', CASE WHEN row_number() OVER (PARTITION BY camera_id, violation_date_mmddyyyy, violations) = 1
      THEN 'loaded' ELSE 'duplicate' END FROM redlight_cam
  UNION ALL
  SELECT 'speed_cam', CASE WHEN row_number() OVER (PARTITION BY camera_id, violation_date_mmddyyyy, violations) = 1
      THEN 'loaded' ELSE 'duplicate' END FROM speed_cam
  UNION ALL
  SELECT 'crashes', CASE WHEN row_number() OVER (PARTITION BY crash_record_id) = 1 THEN 'loaded' ELSE 'duplicate' END FROM crashes)
GROUP BY ALL
