-- Ended policies: time in force from first issue to the ending event.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
                                              ORDER BY event_timestamp DESC, event_id DESC) AS rn
                 FROM policy_history) t WHERE rn = 1),
iss AS (SELECT policy_number, min(event_timestamp) AS issued_at FROM policy_history
        WHERE event_type = 'POLICY_ISSUED' GROUP BY policy_number)
SELECT l.policy_number, l.product_code, l.event_type AS end_status,
       i.issued_at AT TIME ZONE 'UTC' AS issued_at, l.event_timestamp AT TIME ZONE 'UTC' AS ended_at,
       CAST(floor((epoch_us(l.event_timestamp) // 1000 - epoch_us(i.issued_at) // 1000) / 86400000.0) AS BIGINT)
         AS days_in_force
FROM latest l LEFT JOIN iss i ON l.policy_number = i.policy_number
WHERE l.event_type IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED')
