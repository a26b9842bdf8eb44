-- Policy events with their catalog product type; unknown products drop out.
SELECT p.event_id, p.product_code, c.product_type
FROM policy_history p JOIN product_catalog c ON p.product_code = c.product_code
