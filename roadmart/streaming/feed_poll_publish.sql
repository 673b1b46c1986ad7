-- One JSON message per published reading, holding its non-NULL feed fields as strings.
SELECT segmentid, CAST(t AS TIMESTAMP) AS last_updt, fp AS poll_id,
  '{' || concat_ws(',',
    '"segmentid":' || CAST(to_json(segmentid) AS VARCHAR),
    CASE WHEN rw.street IS NOT NULL THEN '"street":' || CAST(to_json(rw.street) AS VARCHAR) END,
    CASE WHEN rw._direction IS NOT NULL THEN '"_direction":' || CAST(to_json(rw._direction) AS VARCHAR) END,
    CASE WHEN rw._fromst IS NOT NULL THEN '"_fromst":' || CAST(to_json(rw._fromst) AS VARCHAR) END,
    CASE WHEN rw._tost IS NOT NULL THEN '"_tost":' || CAST(to_json(rw._tost) AS VARCHAR) END,
    CASE WHEN rw._length IS NOT NULL THEN '"_length":' || CAST(to_json(rw._length) AS VARCHAR) END,
    CASE WHEN rw._strheading IS NOT NULL THEN '"_strheading":' || CAST(to_json(rw._strheading) AS VARCHAR) END,
    CASE WHEN rw._comments IS NOT NULL THEN '"_comments":' || CAST(to_json(rw._comments) AS VARCHAR) END,
    CASE WHEN rw.start_lon IS NOT NULL THEN '"start_lon":' || CAST(to_json(rw.start_lon) AS VARCHAR) END,
    CASE WHEN rw._lif_lat IS NOT NULL THEN '"_lif_lat":' || CAST(to_json(rw._lif_lat) AS VARCHAR) END,
    CASE WHEN rw._lit_lon IS NOT NULL THEN '"_lit_lon":' || CAST(to_json(rw._lit_lon) AS VARCHAR) END,
    CASE WHEN rw._lit_lat IS NOT NULL THEN '"_lit_lat":' || CAST(to_json(rw._lit_lat) AS VARCHAR) END,
    CASE WHEN rw._traffic IS NOT NULL THEN '"_traffic":' || CAST(to_json(rw._traffic) AS VARCHAR) END,
    CASE WHEN rw._last_updt IS NOT NULL THEN '"_last_updt":' || CAST(to_json(rw._last_updt) AS VARCHAR) END
  ) || '}' AS value
FROM {{_first_published}}
