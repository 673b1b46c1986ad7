-- Snapshot rows whose update time is strictly after 2024-12-30 12:00:00.
SELECT poll_id, segmentid, _last_updt, _traffic FROM feed_polls
WHERE try_strptime(_last_updt, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) > TIMESTAMP '2024-12-30 12:00:00'
