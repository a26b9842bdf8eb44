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
