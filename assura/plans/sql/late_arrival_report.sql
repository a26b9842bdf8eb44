-- Ingest lag by table and UTC month, with events more than a day late.
WITH r AS (
  SELECT 'policy' AS source, event_timestamp, ingested_at FROM policy_history
  UNION ALL SELECT 'claim', event_timestamp, ingested_at FROM claim_history
  UNION ALL SELECT 'premium', event_timestamp, ingested_at FROM premium_history),
l AS (SELECT source, date_trunc('month', event_timestamp AT TIME ZONE 'UTC') AS report_month,
             epoch_us(ingested_at) // 1000 - epoch_us(event_timestamp) // 1000 AS lag FROM r),
g AS (SELECT source, report_month, count(*) AS events, count(*) FILTER (WHERE lag > 86400000) AS late_events,
             max(lag) AS max_lag_ms FROM l GROUP BY 1, 2)
SELECT source, report_month, events, late_events, max_lag_ms,
       CAST((2 * CAST(late_events AS HUGEINT) * 10000 + events) // (2 * events) AS DOUBLE) / 100 AS late_share_pct
FROM g
