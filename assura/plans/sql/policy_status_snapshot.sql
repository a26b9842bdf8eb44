-- Current status of each policy from its latest event (greatest time, then greatest event_id).
SELECT policy_number, customer_id, product_code, channel, event_type AS current_status,
       coverage_amount, annual_premium, event_timestamp AT TIME ZONE 'UTC' AS last_event_at
FROM (SELECT *, row_number() OVER (PARTITION BY policy_number
                                   ORDER BY event_timestamp DESC, event_id DESC) AS rn
      FROM policy_history) t
WHERE rn = 1
