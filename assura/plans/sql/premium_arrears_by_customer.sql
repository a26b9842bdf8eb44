-- Unpaid instalments per customer and policy.
WITH billed AS (
    SELECT *, row_number() OVER (PARTITION BY policy_number, due_date
                                 ORDER BY event_timestamp DESC NULLS LAST, event_id DESC NULLS LAST) AS nth
    FROM premium_history
    WHERE event_type IN ('PREMIUM_DUE', 'PREMIUM_OVERDUE', 'PREMIUM_GRACE_PERIOD', 'LAPSE_WARNING', 'PREMIUM_PAID')
)
SELECT customer_id, policy_number, count(*) AS instalments, CAST(sum(amount) AS BIGINT) AS outstanding_amount,
       min(due_date) AS oldest_due_date, max(days_overdue) AS max_days_overdue
FROM billed WHERE nth = 1 AND event_type <> 'PREMIUM_PAID' GROUP BY ALL
