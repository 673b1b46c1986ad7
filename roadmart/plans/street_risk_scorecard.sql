-- Per street: crashes, camera violations, congestion readings and mean speed.
WITH s AS ({{street_dimension}}),
c AS (SELECT street_key, count(*) AS crashes FROM {{crash_fact}} WHERE street_key IS NOT NULL GROUP BY 1),
v AS (
  SELECT cd.street_key, count(*) AS vrows, sum(f.violations) AS vsum
  FROM {{violation_fact}} f JOIN {{camera_dimension}} cd ON cd.camera_id = f.camera_id
  WHERE cd.street_key IS NOT NULL GROUP BY 1
),
r AS (
  SELECT sd.street_key, count(*) AS readings, avg(f.speed) AS avg_speed
  FROM {{congestion_fact_deduplicated}} f JOIN {{segment_dimension}} sd ON sd.segment_id = f.segment_id GROUP BY 1
)
SELECT s.street_key, s.full_street_name, CAST(coalesce(c.crashes, 0) AS BIGINT) AS crashes,
       CAST(coalesce(v.vsum, 0) AS BIGINT) AS violations, CAST(coalesce(r.readings, 0) AS BIGINT) AS readings,
       r.avg_speed
FROM s LEFT JOIN c USING (street_key) LEFT JOIN v USING (street_key) LEFT JOIN r USING (street_key)
WHERE c.crashes IS NOT NULL OR v.vrows IS NOT NULL OR r.readings IS NOT NULL
