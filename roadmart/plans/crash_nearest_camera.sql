-- Every crash with the nearest of all cameras; cameras at the same coordinates stand under their lowest id.
WITH k AS (
  SELECT latitude AS lat, longitude AS lon, min(camera_id) AS camera_id
  FROM {{camera_dimension}} WHERE latitude <> 0 AND longitude <> 0 GROUP BY 1, 2
), p AS (
  SELECT c.crash_record_id, k.camera_id,
    2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(k.lat - c.latitude) / 2), 2)
      + cos(radians(c.latitude)) * cos(radians(k.lat)) * pow(sin(radians(k.lon - c.longitude) / 2), 2)))) AS distance_m
  FROM {{crash_fact}} c CROSS JOIN k WHERE c.latitude <> 0 AND c.longitude <> 0
)
SELECT crash_record_id, arg_min(camera_id, distance_m) AS camera_id, min(distance_m) AS distance_m FROM p GROUP BY 1
