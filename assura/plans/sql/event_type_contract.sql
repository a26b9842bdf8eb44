-- Whether each stored event's type is one of its topic's five published types.
SELECT 'policy_events' AS topic, event_id,
       coalesce(event_type IN ('POLICY_ISSUED', 'POLICY_RENEWED', 'POLICY_LAPSED', 'POLICY_SURRENDERED',
                               'POLICY_CANCELLED'), false) AS allowed
FROM policy_history
UNION ALL
SELECT 'claim_events', event_id,
       coalesce(event_type IN ('CLAIM_SUBMITTED', 'CLAIM_REVIEWING', 'CLAIM_APPROVED', 'CLAIM_REJECTED',
                               'CLAIM_PAID'), false)
FROM claim_history
UNION ALL
SELECT 'premium_events', event_id,
       coalesce(event_type IN ('PREMIUM_DUE', 'PREMIUM_PAID', 'PREMIUM_OVERDUE', 'PREMIUM_GRACE_PERIOD',
                               'LAPSE_WARNING'), false)
FROM premium_history
