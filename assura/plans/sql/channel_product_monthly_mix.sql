-- Issued premium per UTC month, channel and product type, with each cell's share of the month.
WITH cells AS (
  SELECT date_trunc('month', p.event_timestamp AT TIME ZONE 'UTC') AS report_month, p.channel, c.product_type,
         count(*) AS policies, CAST(sum(p.annual_premium) AS BIGINT) AS premium
  FROM policy_history p LEFT JOIN product_catalog c ON p.product_code = c.product_code
  WHERE p.event_type = 'POLICY_ISSUED' GROUP BY 1, 2, 3),
m AS (SELECT report_month, CAST(sum(premium) AS HUGEINT) AS month_total FROM cells GROUP BY 1)
SELECT cells.report_month, channel, product_type, policies, premium,
       CASE WHEN month_total = 0 THEN NULL
            ELSE sign(premium) * sign(month_total)
                 * CAST((2 * abs(CAST(premium AS HUGEINT)) * 10000 + abs(month_total)) // (2 * abs(month_total)) AS DOUBLE)
                 / 100 END AS share_pct
FROM cells JOIN m ON cells.report_month = m.report_month
