-- One row per message of the three event topics, bytes untouched.
SELECT DISTINCT topic, "partition", "offset", "key", "value", msg_timestamp AT TIME ZONE 'UTC' AS msg_timestamp
FROM event_envelopes
WHERE topic IN ('policy_events', 'claim_events', 'premium_events')
