-- Active-policy customers with their count of submitted claim events.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
                                              ORDER BY event_timestamp DESC, event_id DESC) AS rn
                 FROM policy_history) t WHERE rn = 1),
cust AS (SELECT DISTINCT customer_id FROM latest
         WHERE event_type NOT IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED'))
SELECT cust.customer_id,
       (SELECT count(*) FROM claim_history c
        WHERE c.customer_id = cust.customer_id AND c.event_type = 'CLAIM_SUBMITTED') AS claim_count
FROM cust
