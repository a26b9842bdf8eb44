-- Claim and premium events whose customer differs from the one on the policy's latest event.
WITH latest AS (
  SELECT policy_number, customer_id FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY event_timestamp DESC, event_id DESC) AS rn
    FROM policy_history) t WHERE rn = 1),
ev AS (SELECT 'claim' AS source, event_id, policy_number, customer_id FROM claim_history
       UNION ALL SELECT 'premium', event_id, policy_number, customer_id FROM premium_history)
SELECT ev.source, ev.event_id, ev.policy_number, ev.customer_id AS event_customer_id,
       l.customer_id AS policy_customer_id
FROM ev JOIN latest l ON ev.policy_number = l.policy_number
WHERE ev.customer_id IS DISTINCT FROM l.customer_id
