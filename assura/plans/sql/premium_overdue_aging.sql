-- Premium arrears by UTC month and overdue band.
SELECT date_trunc('month', event_timestamp AT TIME ZONE 'UTC') AS report_month,
       count(*) FILTER (WHERE days_overdue <= 0) AS on_time,
       count(*) FILTER (WHERE days_overdue BETWEEN 1 AND 29) AS d1_29,
       count(*) FILTER (WHERE days_overdue BETWEEN 30 AND 59) AS d30_59,
       count(*) FILTER (WHERE days_overdue >= 60) AS d60_plus,
       CAST(coalesce(sum(amount) FILTER (WHERE days_overdue > 0), 0) AS BIGINT) AS overdue_amount
FROM premium_history GROUP BY 1
