-- Violations, rows and distinct cameras per day and camera type.
SELECT violation_date_key, violation_type, CAST(sum(violations) AS BIGINT) AS violations, count(*) AS "rows",
       count(DISTINCT camera_id) AS cameras
FROM {{violation_fact}} WHERE violation_date_key IS NOT NULL GROUP BY ALL
