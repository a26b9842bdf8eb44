-- Every stored event of customer CUST-0000000007.
SELECT 'policy' AS source, event_id, event_type, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
       policy_number, annual_premium AS amount FROM policy_history WHERE customer_id = 'CUST-0000000007'
UNION ALL
SELECT 'claim', event_id, event_type, event_timestamp AT TIME ZONE 'UTC', policy_number, claim_amount
FROM claim_history WHERE customer_id = 'CUST-0000000007'
UNION ALL
SELECT 'premium', event_id, event_type, event_timestamp AT TIME ZONE 'UTC', policy_number, amount
FROM premium_history WHERE customer_id = 'CUST-0000000007'
