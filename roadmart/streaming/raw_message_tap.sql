-- Every message's key and value as text.
SELECT try(decode(key)) AS key, try(decode(value)) AS value FROM feed_messages
