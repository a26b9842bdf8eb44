-- Each customer's stored activity across the three histories.
WITH r AS (
  SELECT 'policy' AS source, customer_id, policy_number, event_timestamp FROM policy_history
  UNION ALL SELECT 'claim', customer_id, policy_number, event_timestamp FROM claim_history
  UNION ALL SELECT 'premium', customer_id, policy_number, event_timestamp FROM premium_history)
SELECT customer_id,
       count(*) FILTER (WHERE source = 'policy') AS policy_events,
       count(*) FILTER (WHERE source = 'claim') AS claim_events,
       count(*) FILTER (WHERE source = 'premium') AS premium_events,
       count(DISTINCT policy_number) AS policies,
       min(event_timestamp) AT TIME ZONE 'UTC' AS first_event_at,
       max(event_timestamp) AT TIME ZONE 'UTC' AS last_event_at
FROM r GROUP BY customer_id
