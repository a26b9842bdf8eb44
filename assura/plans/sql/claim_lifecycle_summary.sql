-- Each claim's lifecycle: final status, key dates, amounts, days from submission to payment.
WITH latest AS (
  SELECT claim_id, customer_id, event_type, claim_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY event_timestamp DESC, event_id DESC) AS rn
    FROM claim_history) t WHERE rn = 1),
g AS (
  SELECT claim_id, count(*) AS events,
         min(event_timestamp) FILTER (WHERE event_type = 'CLAIM_SUBMITTED') AS submitted_at,
         min(event_timestamp) FILTER (WHERE event_type = 'CLAIM_PAID') AS paid_at,
         max(approved_amount) FILTER (WHERE event_type = 'CLAIM_PAID') AS paid_amount
  FROM claim_history GROUP BY claim_id)
SELECT g.claim_id, l.customer_id, g.events, l.event_type AS final_status, l.claim_amount,
       g.submitted_at AT TIME ZONE 'UTC' AS submitted_at, g.paid_at AT TIME ZONE 'UTC' AS paid_at, g.paid_amount,
       CAST(floor((epoch_us(g.paid_at) // 1000 - epoch_us(g.submitted_at) // 1000) / 86400000.0) AS BIGINT)
         AS days_to_payment
FROM g JOIN latest l ON g.claim_id = l.claim_id
