-- Every distinct message of any topic with its UTC archive date.
SELECT DISTINCT topic, "partition", "offset", "key", "value", msg_timestamp AT TIME ZONE 'UTC' AS msg_timestamp,
       CAST(msg_timestamp AT TIME ZONE 'UTC' AS DATE) AS archive_date
FROM event_envelopes
