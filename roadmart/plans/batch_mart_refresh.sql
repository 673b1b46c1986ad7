-- Row counts of the eight mart tables.
SELECT 'd_street' AS table_name, count(*) AS "rows" FROM {{street_dimension}}
UNION ALL SELECT 'd_camera', count(*) FROM {{camera_dimension}}
UNION ALL SELECT 'd_segment', count(*) FROM {{segment_dimension}}
UNION ALL SELECT 'd_date', count(*) FROM {{date_dimension}}
UNION ALL SELECT 'd_hour', count(*) FROM {{hour_dimension}}
UNION ALL SELECT 'f_violation', count(*) FROM {{violation_fact}}
UNION ALL SELECT 'f_congestion', count(*) FROM {{congestion_fact_deduplicated}}
UNION ALL SELECT 'f_crash', count(*) FROM {{crash_fact}}
