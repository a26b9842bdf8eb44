-- Per issue-month cohort, policies not yet ended, month by month through December 2025.
WITH pol AS (
  SELECT policy_number,
         min(event_timestamp) FILTER (WHERE event_type = 'POLICY_ISSUED') AS first_issue,
         min(event_timestamp) FILTER (WHERE event_type IN ('POLICY_LAPSED', 'POLICY_SURRENDERED',
                                                            'POLICY_CANCELLED')) AS first_end
  FROM policy_history GROUP BY policy_number),
c AS (
  SELECT date_trunc('month', first_issue AT TIME ZONE 'UTC') AS cohort_month,
         date_trunc('month', first_end AT TIME ZONE 'UTC') AS end_month
  FROM pol WHERE first_issue IS NOT NULL),
grid AS (
  SELECT cohort_month, CAST(m AS INTEGER) AS months_since
  FROM (SELECT DISTINCT cohort_month FROM c) x,
       range(0, CAST(datediff('month', cohort_month, TIMESTAMP '2025-12-01') + 1 AS BIGINT)) r(m))
SELECT g.cohort_month, g.months_since,
       (SELECT count(*) FROM c WHERE c.cohort_month = g.cohort_month) AS cohort_size,
       (SELECT count(*) FROM c WHERE c.cohort_month = g.cohort_month
          AND (c.end_month IS NULL OR c.end_month > g.cohort_month + to_months(g.months_since))) AS active,
       CAST((2 * CAST((SELECT count(*) FROM c WHERE c.cohort_month = g.cohort_month
                         AND (c.end_month IS NULL OR c.end_month > g.cohort_month + to_months(g.months_since)))
                      AS HUGEINT) * 10000
             + (SELECT count(*) FROM c WHERE c.cohort_month = g.cohort_month))
            // (2 * (SELECT count(*) FROM c WHERE c.cohort_month = g.cohort_month)) AS DOUBLE) / 100 AS retention_pct
FROM grid g
