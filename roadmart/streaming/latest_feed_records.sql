-- The newest 10,000 rows of each poll by update time, then segment id as an integer.
SELECT poll_id, CAST(rn AS INTEGER) AS rank, segmentid, _last_updt, _traffic FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY
      try_strptime(_last_updt, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) DESC NULLS LAST,
      CASE WHEN regexp_full_match(segmentid, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(segmentid) AS BIGINT) END ASC NULLS LAST,
      segmentid, street, _direction, _fromst, _tost, _length, _strheading, _comments, start_lon, _lif_lat,
      _lit_lon, _lit_lat, _traffic, _last_updt) AS rn
  FROM feed_polls) WHERE rn <= 10000
