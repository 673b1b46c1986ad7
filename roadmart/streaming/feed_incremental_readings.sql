-- Each reading once, at the first poll that holds it, dropping readings more than an hour late.
SELECT segmentid, CAST(t AS TIMESTAMP) AS last_updt, fp AS first_poll_id, traffic FROM {{_first_published}}
