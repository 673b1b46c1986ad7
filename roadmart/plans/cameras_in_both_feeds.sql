-- Camera ids present in both feeds with their row counts in each.
SELECT r.camera_id, r.n AS redlight_rows, s.n AS speed_rows
FROM (SELECT camera_id, count(*) AS n FROM redlight_cam WHERE camera_id IS NOT NULL GROUP BY 1) r
JOIN (SELECT camera_id, count(*) AS n FROM speed_cam WHERE camera_id IS NOT NULL GROUP BY 1) s USING (camera_id)
