-- Tier of each customer with active policies by total active annual premium.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
                                              ORDER BY event_timestamp DESC, event_id DESC) AS rn
                 FROM policy_history) t WHERE rn = 1),
agg AS (SELECT customer_id, CAST(sum(annual_premium) AS BIGINT) AS total_annual_premium FROM latest
        WHERE event_type NOT IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED')
        GROUP BY customer_id)
SELECT customer_id, total_annual_premium,
       CASE WHEN total_annual_premium >= 500000 THEN 'PLATINUM'
            WHEN total_annual_premium >= 200000 THEN 'GOLD'
            WHEN total_annual_premium >= 50000 THEN 'SILVER' ELSE 'STANDARD' END AS customer_tier
FROM agg
