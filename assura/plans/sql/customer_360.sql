-- Per customer with an active policy: cover, premium, dates, claims, lapse risk and tier.
SELECT customer_id, count(*) AS total_policies, sum(cover)::BIGINT AS total_coverage, sum(premium)::BIGINT AS total_annual_premium,
  min(happened)::TIMESTAMP AS first_policy_date, max(happened)::TIMESTAMP AS latest_policy_date,
  (SELECT count(*) FROM claim_history c WHERE c.customer_id = p.customer_id AND c.event_type = 'CLAIM_SUBMITTED') AS claim_count,
  (SELECT count(*) FROM premium_history m WHERE m.customer_id = p.customer_id AND m.is_lapse_risk) AS lapse_risk_count,
  CASE WHEN sum(premium) < 50000 THEN 'STANDARD' WHEN sum(premium) < 200000 THEN 'SILVER'
       WHEN sum(premium) < 500000 THEN 'GOLD' ELSE 'PLATINUM' END AS customer_tier
FROM (
  SELECT last.customer_id, last.coverage_amount AS cover, last.annual_premium AS premium, last.event_timestamp AS happened, last.event_type AS status
  FROM (SELECT arg_max(h, (h.event_timestamp, h.event_id)) AS last FROM policy_history h GROUP BY h.policy_number)
) p
WHERE status NOT IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED')
GROUP BY customer_id
