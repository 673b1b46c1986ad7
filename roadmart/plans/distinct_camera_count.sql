-- Distinct non-NULL camera ids over both feeds.
SELECT count(DISTINCT camera_id) AS cameras FROM (SELECT camera_id FROM redlight_cam UNION ALL SELECT camera_id FROM speed_cam)
