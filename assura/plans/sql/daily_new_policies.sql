-- Issued policy volume by UTC day, product, product type and channel.
SELECT date_trunc('day', p.event_timestamp AT TIME ZONE 'UTC') AS report_date,
       p.product_code, c.product_type, p.channel,
       count(*) AS new_policies,
       CAST(sum(p.coverage_amount) AS BIGINT) AS total_coverage,
       CAST(sum(p.annual_premium) AS BIGINT) AS total_premium,
       CAST((2 * CAST(sum(p.annual_premium) AS HUGEINT) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_premium
FROM policy_history p JOIN product_catalog c ON p.product_code = c.product_code
WHERE p.event_type = 'POLICY_ISSUED'
GROUP BY 1, 2, 3, 4
