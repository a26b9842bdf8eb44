-- Lapse-risk premium events from 2024-04-01 (inclusive) to 2024-10-01 (exclusive), UTC.
SELECT event_id, customer_id, policy_number, event_type, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
       days_overdue, amount
FROM premium_history
WHERE is_lapse_risk
  AND event_timestamp >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2024-10-01 00:00:00+00'
