-- Claims with a reason to look into them, one row per reason.
WITH events AS (
    SELECT claim_id, policy_number, customer_id, event_timestamp, claim_amount, approved_amount,
           event_type IN ('CLAIM_APPROVED', 'CLAIM_PAID') AS approval
    FROM (SELECT * FROM claim_history UNION ALL BY NAME SELECT * FROM branch_claims)
), claims AS (
    SELECT claim_id, policy_number, customer_id, min(event_timestamp) AS first_event_at,
           max(approved_amount) FILTER (WHERE approval) AS approved_amount, bool_or(approval) AS approved,
           bool_or(approval AND approved_amount > claim_amount) AS above
    FROM events GROUP BY ALL
)
SELECT claim_id, policy_number, customer_id, rule, first_event_at, approved_amount
FROM (
    SELECT *, 'approval_above_claim' AS rule FROM claims WHERE above
    UNION ALL
    SELECT *, 'shared_claim_id' FROM claims c
    WHERE EXISTS (SELECT 1 FROM events e WHERE e.claim_id = c.claim_id AND e.customer_id <> c.customer_id)
    UNION ALL
    SELECT *, 'policy_ended' FROM claims c
    WHERE approved AND (SELECT p.event_type FROM policy_history p
                        WHERE p.policy_number = c.policy_number AND p.event_timestamp < c.first_event_at
                        ORDER BY p.event_timestamp DESC, p.event_id DESC LIMIT 1)
                       IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED')
)
