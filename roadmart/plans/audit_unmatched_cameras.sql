-- Cameras of the camera dimension without a street.
SELECT camera_id, type, address FROM {{camera_dimension}} WHERE street_key IS NULL
