-- Congestion rows of every message that is one JSON object; no speed filter.
SELECT record_id, segment_id, timestamp, gmtts_str, speed, bus_count, message_count, date_key, hour_key
FROM {{_live_rows}} WHERE NOT is_corrupt
