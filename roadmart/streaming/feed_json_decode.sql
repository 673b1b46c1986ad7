-- Each message flattened into the fourteen feed fields as text, with a flag for values that are
-- not one JSON object.
WITH m AS (SELECT "partition", "offset", try(decode(value)) AS v FROM feed_messages),
j AS (
  SELECT "partition", "offset", v,
         coalesce(try(json_valid(v)), false) AND coalesce(try(json_type(v)) = 'OBJECT', false) AS ok
  FROM m
)
SELECT "partition", "offset",
  CASE WHEN ok THEN try(json_extract_string(v, '$."segmentid"')) END AS segmentid,
  CASE WHEN ok THEN try(json_extract_string(v, '$."street"')) END AS street,
  CASE WHEN ok THEN try(json_extract_string(v, '$."_direction"')) END AS _direction,
  CASE WHEN ok THEN try(json_extract_string(v, '$."_fromst"')) END AS _fromst,
  CASE WHEN ok THEN try(json_extract_string(v, '$."_tost"')) END AS _tost,
  CASE WHEN ok THEN try(json_extract_string(v, '$."_length"')) END AS _length,
  CASE WHEN ok THEN try(json_extract_string(v, '$."_strheading"')) END AS _strheading,
  CASE WHEN ok THEN try(json_extract_string(v, '$."_comments"')) END AS _comments,
  CASE WHEN ok THEN try(json_extract_string(v, '$."start_lon"')) END AS start_lon,
  CASE WHEN ok THEN try(json_extract_string(v, '$."_lif_lat"')) END AS _lif_lat,
  CASE WHEN ok THEN try(json_extract_string(v, '$."_lit_lon"')) END AS _lit_lon,
  CASE WHEN ok THEN try(json_extract_string(v, '$."_lit_lat"')) END AS _lit_lat,
  CASE WHEN ok THEN try(json_extract_string(v, '$."_traffic"')) END AS _traffic,
  CASE WHEN ok THEN try(json_extract_string(v, '$."_last_updt"')) END AS _last_updt,
  NOT ok AS is_corrupt
FROM j
