-- Product codes used by policy events but missing from the catalog.
SELECT product_code, count(*) AS events, count(DISTINCT policy_number) AS policies,
       min(event_timestamp) AT TIME ZONE 'UTC' AS first_seen, max(event_timestamp) AT TIME ZONE 'UTC' AS last_seen
FROM policy_history p
WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_code = p.product_code)
GROUP BY product_code
