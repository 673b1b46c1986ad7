-- Per segment: polls holding it, newest update time, and its age in whole seconds at the last poll.
WITH lp AS (SELECT max(polled_at) AS l FROM feed_polls),
s AS (
  SELECT segmentid, count(DISTINCT poll_id) AS polls,
         max(try_strptime(_last_updt, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])) AS lu
  FROM feed_polls GROUP BY 1
)
SELECT segmentid, polls, CAST(lu AS TIMESTAMP) AS last_updt,
       CAST(floor((epoch_us(l) - epoch_us(lu)) / 1000000.0) AS BIGINT) AS staleness_seconds
FROM s, lp
