-- Per agent and UTC month: issued, renewed and ended events, and issued premium.
SELECT agent_id, date_trunc('month', event_timestamp AT TIME ZONE 'UTC') AS report_month,
       count(*) FILTER (WHERE event_type = 'POLICY_ISSUED') AS issued,
       count(*) FILTER (WHERE event_type = 'POLICY_RENEWED') AS renewed,
       count(*) FILTER (WHERE event_type IN ('POLICY_LAPSED', 'POLICY_SURRENDERED', 'POLICY_CANCELLED')) AS ended,
       CAST(coalesce(sum(annual_premium) FILTER (WHERE event_type = 'POLICY_ISSUED'), 0) AS BIGINT) AS issued_premium
FROM policy_history GROUP BY 1, 2
