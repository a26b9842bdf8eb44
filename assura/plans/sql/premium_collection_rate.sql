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
