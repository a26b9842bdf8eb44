-- Row count of every registered name: the four tables and the five reports.
SELECT 'policy_history' AS view_name, count(*) AS row_count FROM policy_history
UNION ALL
SELECT 'claim_history' AS view_name, count(*) AS row_count FROM claim_history
UNION ALL
SELECT 'premium_history' AS view_name, count(*) AS row_count FROM premium_history
UNION ALL
SELECT 'product_catalog' AS view_name, count(*) AS row_count FROM product_catalog
UNION ALL
SELECT 'v_daily_new_policies', count(*) FROM (
-- Issued policy volume by UTC day, product, product type and channel.
SELECT date_trunc('day', p.event_timestamp AT TIME ZONE 'UTC') AS report_date,
       p.product_code, c.product_type, p.channel,
       count(*) AS new_policies,
       CAST(sum(p.coverage_amount) AS BIGINT) AS total_coverage,
       CAST(sum(p.annual_premium) AS BIGINT) AS total_premium,
       CAST((2 * CAST(sum(p.annual_premium) AS HUGEINT) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_premium
FROM policy_history p JOIN product_catalog c ON p.product_code = c.product_code
WHERE p.event_type = 'POLICY_ISSUED'
GROUP BY 1, 2, 3, 4
) v_daily_new_policies
UNION ALL
SELECT 'v_policy_status_snapshot', count(*) FROM (
-- Current status of each policy from its latest event (greatest time, then greatest event_id).
SELECT policy_number, customer_id, product_code, channel, event_type AS current_status,
       coverage_amount, annual_premium, event_timestamp AT TIME ZONE 'UTC' AS last_event_at
FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
                                   ORDER BY event_timestamp DESC, event_id DESC) AS rn
      FROM policy_history) t
WHERE rn = 1
) v_policy_status_snapshot
UNION ALL
SELECT 'v_monthly_claim_analysis', count(*) FROM (
-- Claim outcomes by UTC month and claim type, rounded half away from zero on exact quotients.
WITH g AS (
  SELECT date_trunc('month', event_timestamp AT TIME ZONE 'UTC') AS report_month, claim_type,
         count(*) AS total_claims,
         count(*) FILTER (WHERE event_type = 'CLAIM_APPROVED') AS approved_claims,
         count(*) FILTER (WHERE event_type = 'CLAIM_REJECTED') AS rejected_claims,
         CAST(sum(approved_amount) AS BIGINT) AS total_paid_amount,
         CAST(sum(days_to_process) AS HUGEINT) AS days_sum, count(days_to_process) AS days_n,
         CAST(sum(CASE WHEN loss_ratio > 0 THEN CAST(loss_ratio * 10000 AS BIGINT) END) AS HUGEINT) AS r_sum,
         count(*) FILTER (WHERE loss_ratio > 0) AS r_n
  FROM claim_history GROUP BY 1, 2)
SELECT report_month, claim_type, total_claims, approved_claims, rejected_claims,
       CAST((2 * CAST(approved_claims AS HUGEINT) * 10000 + total_claims) // (2 * total_claims) AS DOUBLE) / 100
         AS approval_rate_pct,
       total_paid_amount,
       CASE WHEN days_n = 0 THEN NULL
            ELSE sign(days_sum) * CAST((2 * abs(days_sum) * 10 + days_n) // (2 * days_n) AS DOUBLE) / 10 END
         AS avg_process_days,
       CASE WHEN r_n = 0 THEN NULL
            ELSE CAST((2 * r_sum + r_n) // (2 * r_n) AS DOUBLE) / 10000 END AS avg_loss_ratio
FROM g
) v_monthly_claim_analysis
UNION ALL
SELECT 'v_premium_collection_rate', count(*) FROM (
-- Premium collection and arrears by UTC month.
WITH g AS (
  SELECT date_trunc('month', event_timestamp AT TIME ZONE 'UTC') AS report_month,
         count(*) FILTER (WHERE event_type = 'PREMIUM_DUE') AS total_due,
         count(*) FILTER (WHERE event_type = 'PREMIUM_PAID') AS total_paid,
         count(*) FILTER (WHERE event_type = 'PREMIUM_OVERDUE') AS overdue_count,
         count(*) FILTER (WHERE is_lapse_risk) AS lapse_risk_count,
         CAST(sum(amount) FILTER (WHERE event_type = 'PREMIUM_PAID') AS BIGINT) AS collected_amount
  FROM premium_history GROUP BY 1)
SELECT report_month, total_due, total_paid,
       CASE WHEN total_due = 0 THEN NULL
            ELSE CAST((2 * CAST(total_paid AS HUGEINT) * 10000 + total_due) // (2 * total_due) AS DOUBLE) / 100 END
         AS collection_rate_pct,
       overdue_count, lapse_risk_count, collected_amount
FROM g
) v_premium_collection_rate
UNION ALL
SELECT 'v_customer_360', count(*) FROM (
-- Per customer with an active policy: cover, premium, dates, claims, lapse risk and tier.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
                                              ORDER BY event_timestamp DESC, event_id DESC) AS rn
                 FROM policy_history) t WHERE rn = 1),
active AS (
  SELECT * FROM latest WHERE event_type NOT IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED')),
cs AS (SELECT customer_id, count(*) FILTER (WHERE event_type = 'CLAIM_SUBMITTED') AS claim_count
       FROM claim_history GROUP BY customer_id),
ps AS (SELECT customer_id, count(*) FILTER (WHERE is_lapse_risk) AS lapse_risk_count
       FROM premium_history GROUP BY customer_id),
agg AS (
  SELECT customer_id, count(DISTINCT policy_number) AS total_policies,
         CAST(sum(coverage_amount) AS BIGINT) AS total_coverage,
         CAST(sum(annual_premium) AS BIGINT) AS total_annual_premium,
         min(event_timestamp) AT TIME ZONE 'UTC' AS first_policy_date,
         max(event_timestamp) AT TIME ZONE 'UTC' AS latest_policy_date
  FROM active GROUP BY customer_id)
SELECT agg.customer_id, total_policies, total_coverage, total_annual_premium,
       first_policy_date, latest_policy_date,
       coalesce(cs.claim_count, 0) AS claim_count, coalesce(ps.lapse_risk_count, 0) AS lapse_risk_count,
       CASE WHEN total_annual_premium >= 500000 THEN 'PLATINUM'
            WHEN total_annual_premium >= 200000 THEN 'GOLD'
            WHEN total_annual_premium >= 50000 THEN 'SILVER' ELSE 'STANDARD' END AS customer_tier
FROM agg LEFT JOIN cs ON agg.customer_id = cs.customer_id LEFT JOIN ps ON agg.customer_id = ps.customer_id
) v_customer_360
