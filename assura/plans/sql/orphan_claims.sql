-- Claims filed against policy numbers with no stored policy event.
WITH o AS (SELECT * FROM claim_history c
           WHERE NOT EXISTS (SELECT 1 FROM policy_history p WHERE p.policy_number = c.policy_number)),
latest AS (SELECT claim_id, policy_number, customer_id FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id, policy_number
                                 ORDER BY event_timestamp DESC, event_id DESC) AS rn FROM o) t WHERE rn = 1)
SELECT o.claim_id, o.policy_number, l.customer_id, count(*) AS events,
       min(o.event_timestamp) AT TIME ZONE 'UTC' AS first_event_at
FROM o JOIN latest l ON o.claim_id = l.claim_id AND o.policy_number = l.policy_number
GROUP BY o.claim_id, o.policy_number, l.customer_id
