-- Monthly violations and reporting cameras per camera type against the same month a year earlier.
WITH m AS (
  SELECT violation_type, CAST(violation_date_key // 100 AS INTEGER) AS month,
         CAST(coalesce(sum(violations), 0) AS BIGINT) AS violations, count(DISTINCT camera_id) AS cameras
  FROM {{violation_fact}} WHERE violation_date_key IS NOT NULL GROUP BY ALL
)
SELECT m.violation_type, m.month, m.violations, m.cameras, p.violations AS prev_year_violations,
       CASE WHEN p.violations > 0 THEN CAST(m.violations - p.violations AS DOUBLE) / p.violations END AS change
FROM m LEFT JOIN m p ON p.violation_type = m.violation_type AND p.month = m.month - 100
