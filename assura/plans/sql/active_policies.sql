-- Policies whose latest event is not a lapse, surrender or cancellation.
SELECT policy_number, customer_id, coverage_amount, annual_premium, event_type,
       event_timestamp AT TIME ZONE 'UTC' AS event_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
                                   ORDER BY event_timestamp DESC, event_id DESC) AS rn
      FROM policy_history) t
WHERE rn = 1 AND event_type NOT IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED')
