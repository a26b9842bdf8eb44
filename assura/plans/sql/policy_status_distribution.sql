-- Policies and their share by current status.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
                                              ORDER BY event_timestamp DESC, event_id DESC) AS rn
                 FROM policy_history) t WHERE rn = 1),
g AS (SELECT event_type AS current_status, count(*) AS policy_count FROM latest GROUP BY 1)
SELECT current_status, policy_count,
       CAST((2 * CAST(policy_count AS HUGEINT) * 10000 + (SELECT sum(policy_count) FROM g))
            // (2 * (SELECT sum(policy_count) FROM g)) AS DOUBLE) / 100 AS share_pct
FROM g
