-- Readings at their first poll, kept unless more than an hour older than the newest reading of
-- earlier polls; when the poll holds several rows of a reading, the first by field values
-- (NULLs last) is used.
WITH r AS (
  SELECT *, try_strptime(_last_updt, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS t FROM feed_polls
), r2 AS (SELECT * FROM r WHERE t IS NOT NULL),
f AS (SELECT segmentid, t, min(poll_id) AS fp FROM r2 GROUP BY ALL),
pm AS (SELECT poll_id, max(t) AS m FROM r2 GROUP BY 1),
cur AS (SELECT poll_id, max(m) OVER (ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c FROM pm),
c AS (
  SELECT f.segmentid, f.t, f.fp, r2.*, row_number() OVER (PARTITION BY f.segmentid, f.t ORDER BY
      r2.street ASC NULLS LAST, r2._direction ASC NULLS LAST, r2._fromst ASC NULLS LAST, r2._tost ASC NULLS LAST,
      r2._length ASC NULLS LAST, r2._strheading ASC NULLS LAST, r2._comments ASC NULLS LAST,
      r2.start_lon ASC NULLS LAST, r2._lif_lat ASC NULLS LAST, r2._lit_lon ASC NULLS LAST,
      r2._lit_lat ASC NULLS LAST, r2._traffic ASC NULLS LAST, r2._last_updt ASC NULLS LAST) AS rn
  FROM f JOIN cur ON cur.poll_id = f.fp
  JOIN r2 ON r2.segmentid = f.segmentid AND r2.t = f.t AND r2.poll_id = f.fp
  WHERE cur.c IS NULL OR f.t >= cur.c - INTERVAL 1 HOUR
)
SELECT segmentid, t, fp, _traffic AS traffic,
  {'street': street, '_direction': _direction, '_fromst': _fromst, '_tost': _tost, '_length': _length,
   '_strheading': _strheading, '_comments': _comments, 'start_lon': start_lon, '_lif_lat': _lif_lat,
   '_lit_lon': _lit_lon, '_lit_lat': _lit_lat, '_traffic': _traffic, '_last_updt': _last_updt} AS rw
FROM c WHERE rn = 1
