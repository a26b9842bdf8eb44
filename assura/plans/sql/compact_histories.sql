WITH events AS (
  SELECT 'policy' AS source, event_timestamp, customer_id, annual_premium AS amount FROM policy_history
  UNION ALL SELECT 'claim', event_timestamp, customer_id, claim_amount FROM claim_history
  UNION ALL SELECT 'premium', event_timestamp, customer_id, amount FROM premium_history
)
SELECT source, date_trunc('month', event_timestamp::TIMESTAMP) AS event_month, count(*) AS events, count(DISTINCT customer_id) AS customers,
  sum(amount)::BIGINT AS amount, min(event_timestamp)::TIMESTAMP AS first_event_at, max(event_timestamp)::TIMESTAMP AS last_event_at
FROM events GROUP BY ALL
