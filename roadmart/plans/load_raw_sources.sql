-- Rows and declared column count of each landed source.
SELECT 'streets' AS source, count(*) AS "rows", 7 AS columns FROM streets
UNION ALL SELECT 'redlight_cam', count(*), 10 FROM redlight_cam
UNION ALL SELECT 'speed_cam', count(*), 9 FROM speed_cam
UNION ALL SELECT 'traffic_hist', count(*), 22 FROM traffic_hist
UNION ALL SELECT 'crashes', count(*), 29 FROM crashes
