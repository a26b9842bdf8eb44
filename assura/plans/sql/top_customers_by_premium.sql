-- The 20 customers with the largest collected premium.
WITH g AS (SELECT customer_id, CAST(sum(amount) AS BIGINT) AS collected, count(*) AS paid_events
           FROM premium_history WHERE event_type = 'PREMIUM_PAID' GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY collected DESC, customer_id) AS INTEGER) AS rank,
       customer_id, collected, paid_events
FROM g ORDER BY collected DESC, customer_id LIMIT 20
