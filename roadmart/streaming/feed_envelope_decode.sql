-- Each message with its binary key and value decoded as UTF-8 text; the publish time as a zoned timestamp.
SELECT "partition", "offset", CAST("timestamp" AS TIMESTAMPTZ) AS "timestamp", try(decode(key)) AS key,
       try(decode(value)) AS value
FROM feed_messages
