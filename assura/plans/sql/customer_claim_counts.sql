-- Submitted claim events per customer over all claim history.
SELECT customer_id, count(*) FILTER (WHERE event_type = 'CLAIM_SUBMITTED') AS claim_count
FROM claim_history GROUP BY customer_id
