-- Stored event types outside each topic's published set, with volumes and first/last sighting.
WITH rows AS (
  SELECT 'policy' AS source, event_type, event_timestamp FROM policy_history
  WHERE NOT coalesce(event_type IN ('POLICY_ISSUED', 'POLICY_RENEWED', 'POLICY_LAPSED', 'POLICY_SURRENDERED',
                                    'POLICY_CANCELLED'), false)
  UNION ALL
  SELECT 'claim', event_type, event_timestamp FROM claim_history
  WHERE NOT coalesce(event_type IN ('CLAIM_SUBMITTED', 'CLAIM_REVIEWING', 'CLAIM_APPROVED', 'CLAIM_REJECTED',
                                    'CLAIM_PAID'), false)
  UNION ALL
  SELECT 'premium', event_type, event_timestamp FROM premium_history
  WHERE NOT coalesce(event_type IN ('PREMIUM_DUE', 'PREMIUM_PAID', 'PREMIUM_OVERDUE', 'PREMIUM_GRACE_PERIOD',
                                    'LAPSE_WARNING'), false))
SELECT source, event_type, count(*) AS events, min(event_timestamp) AT TIME ZONE 'UTC' AS first_seen,
       max(event_timestamp) AT TIME ZONE 'UTC' AS last_seen
FROM rows GROUP BY 1, 2
