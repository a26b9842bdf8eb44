-- Issued DIGITAL policy events from 2024-03-01 (inclusive) to 2024-07-01 (exclusive), UTC.
SELECT event_id, event_type, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, policy_number, customer_id,
       product_code, product_name, coverage_amount, annual_premium, policy_start_date, policy_end_date,
       agent_id, channel
FROM policy_history
WHERE event_type = 'POLICY_ISSUED' AND channel = 'DIGITAL'
  AND event_timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00'
