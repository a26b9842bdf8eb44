-- Lapse-risk premium events per customer over all premium history.
SELECT customer_id, count(*) FILTER (WHERE is_lapse_risk) AS lapse_risk_count
FROM premium_history GROUP BY customer_id
