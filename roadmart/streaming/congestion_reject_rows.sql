-- Messages that give no congestion row or one without a record id.
SELECT "partition", "offset", value FROM {{_live_rows}} WHERE is_corrupt OR record_id IS NULL
