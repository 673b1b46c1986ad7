-- Readings and mean speed on each crash's street within 60 minutes before and after it.
WITH r AS (
  SELECT s.street_key, date_trunc('second', f.timestamp) AS t, f.speed
  FROM {{congestion_fact_deduplicated}} f JOIN {{segment_dimension}} s ON s.segment_id = f.segment_id
)
SELECT c.crash_record_id, c.street_key,
  count(*) FILTER (WHERE r.t < c.crash_timestamp) AS readings_before,
  avg(r.speed) FILTER (WHERE r.t < c.crash_timestamp) AS speed_before,
  count(*) FILTER (WHERE r.t >= c.crash_timestamp) AS readings_after,
  avg(r.speed) FILTER (WHERE r.t >= c.crash_timestamp) AS speed_after
FROM {{crash_fact}} c JOIN r ON r.street_key = c.street_key
  AND r.t >= c.crash_timestamp - INTERVAL 60 MINUTE AND r.t < c.crash_timestamp + INTERVAL 60 MINUTE
GROUP BY 1, 2
