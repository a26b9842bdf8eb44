-- Valued at the start of 2025.
WITH events AS (
  SELECT claim_id, date_trunc('month', event_timestamp::TIMESTAMP) AS month, event_type, approved_amount
  FROM claim_history WHERE event_timestamp::TIMESTAMP < TIMESTAMP '2025-01-01'
), claims AS (
  SELECT claim_id, min(month) AS origin_month FROM events GROUP BY 1
), origins AS (
  SELECT origin_month, count(*) AS claims, date_diff('month', origin_month, TIMESTAMP '2024-12-01') AS last_age FROM claims GROUP BY 1
), triangle AS (
  SELECT o.origin_month, o.last_age, k.age,
    coalesce((SELECT sum(e.approved_amount) FROM events e JOIN claims c ON c.claim_id = e.claim_id
              WHERE c.origin_month = o.origin_month AND e.event_type = 'CLAIM_PAID'
                AND e.month <= o.origin_month + to_months(k.age::INTEGER)), 0)::DOUBLE AS total
  FROM origins o, LATERAL (SELECT unnest(range(o.last_age + 1)) AS age) k
), factors AS (
  SELECT a.age, CASE WHEN sum(a.total) = 0 THEN 1 ELSE sum(b.total) / sum(a.total) END AS factor
  FROM triangle a JOIN triangle b ON a.origin_month = b.origin_month AND b.age = a.age + 1 GROUP BY 1
), results AS (
  SELECT o.origin_month, o.claims, t.total, t.total * coalesce((SELECT product(factor) FROM factors f WHERE f.age >= o.last_age), 1) AS ultimate
  FROM origins o JOIN triangle t ON t.origin_month = o.origin_month AND t.age = o.last_age
)
SELECT origin_month, claims, total::BIGINT AS paid, ultimate, ultimate - total AS reserve FROM results
