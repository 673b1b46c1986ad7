-- The twenty most recent crashes, newest first, ties by id.
SELECT CAST(row_number() OVER (ORDER BY crash_timestamp DESC NULLS LAST, crash_record_id ASC) AS INTEGER) AS rank,
       crash_record_id, crash_timestamp, street_key
FROM {{crash_fact}} ORDER BY crash_timestamp DESC NULLS LAST, crash_record_id ASC LIMIT 20
