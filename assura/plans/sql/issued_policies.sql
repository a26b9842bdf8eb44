-- Stored policy events of type exactly POLICY_ISSUED.
SELECT event_id, policy_number, customer_id, product_code, channel, coverage_amount, annual_premium,
       event_timestamp AT TIME ZONE 'UTC' AS event_timestamp
FROM policy_history WHERE event_type = 'POLICY_ISSUED'
