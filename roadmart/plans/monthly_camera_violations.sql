-- Violations and distinct days per camera, type and yyyyMM month.
SELECT camera_id, violation_type, CAST(violation_date_key // 100 AS INTEGER) AS month,
       CAST(sum(violations) AS BIGINT) AS violations, count(DISTINCT violation_date_key) AS days
FROM {{violation_fact}} WHERE camera_id IS NOT NULL AND violation_date_key IS NOT NULL GROUP BY ALL
