-- January 2024 to December 2025.
WITH months AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS report_month
), current_events AS (
  SELECT m.report_month, h.event_type, h.product_code, h.coverage_amount, h.annual_premium
  FROM months m JOIN policy_history h ON h.event_timestamp::TIMESTAMP < m.report_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.report_month, h.policy_number ORDER BY h.event_timestamp DESC, h.event_id DESC) = 1
)
SELECT report_month, product_type, count(*) AS policies, sum(coverage_amount)::BIGINT AS coverage, sum(e.annual_premium)::BIGINT AS annual_premium
FROM current_events e LEFT JOIN product_catalog p ON p.product_code = e.product_code
WHERE event_type NOT IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED')
GROUP BY ALL
