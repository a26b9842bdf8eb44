-- Approved versus submitted claim amounts by the claimed policy's product type and claim type.
WITH latest AS (
  SELECT policy_number, product_code FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY event_timestamp DESC, event_id DESC) AS rn
    FROM policy_history) t WHERE rn = 1),
g AS (
  SELECT pc.product_type, c.claim_type,
         CAST(coalesce(sum(c.claim_amount) FILTER (WHERE c.event_type = 'CLAIM_SUBMITTED'), 0) AS BIGINT) AS claimed,
         CAST(coalesce(sum(c.approved_amount) FILTER (WHERE c.event_type = 'CLAIM_APPROVED'), 0) AS BIGINT) AS approved
  FROM claim_history c LEFT JOIN latest l ON c.policy_number = l.policy_number
       LEFT JOIN product_catalog pc ON l.product_code = pc.product_code
  GROUP BY 1, 2)
SELECT product_type, claim_type, claimed, approved,
       CASE WHEN claimed = 0 THEN NULL
            ELSE sign(approved) * sign(claimed)
                 * CAST((2 * abs(CAST(approved AS HUGEINT)) * 10000 + abs(claimed)) // (2 * abs(claimed)) AS DOUBLE)
                 / 10000 END AS ratio
FROM g
