-- January 2024 to December 2025.
WITH months AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS report_month
), terms AS (
  SELECT policy_number, event_type, annual_premium, product_type, event_timestamp::TIMESTAMP AS valid_from, event_id,
         coalesce(lead(event_timestamp::TIMESTAMP) OVER (PARTITION BY policy_number ORDER BY event_timestamp, event_id), TIMESTAMP '2026-01-01') AS valid_to
  FROM policy_history LEFT JOIN product_catalog USING (product_code)
), figures AS (
  SELECT report_month, product_type, 0 AS paid, annual_premium::HUGEINT
         * (epoch_us(least(valid_to, report_month + INTERVAL 1 MONTH)) - epoch_us(greatest(valid_from, report_month))) AS earned
  FROM terms JOIN months ON valid_from < report_month + INTERVAL 1 MONTH AND valid_to > report_month AND valid_from < valid_to
  WHERE event_type NOT IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED')
  UNION ALL
  SELECT date_trunc('month', c.event_timestamp::TIMESTAMP),
         (SELECT arg_max(t.product_type, (t.valid_from, t.event_id))
          FROM terms t WHERE t.policy_number = c.policy_number AND t.valid_from <= c.event_timestamp::TIMESTAMP AND t.valid_to > c.event_timestamp::TIMESTAMP),
         approved_amount, 0
  FROM claim_history c
  WHERE event_type = 'CLAIM_PAID' AND event_timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT report_month, product_type, sum(earned)::DOUBLE / 31536000000000 AS earned_premium, sum(paid)::BIGINT AS claims_paid,
       claims_paid / nullif(earned_premium, 0) AS loss_ratio
FROM figures
GROUP BY report_month, product_type
