WITH billed AS (
    SELECT * FROM transaction_log
    WHERE crm IS NOT NULL
    QUALIFY line_seq = max(line_seq) OVER (PARTITION BY crm)
)
SELECT crm,
       CASE
           WHEN c.crm IS NULL THEN 'not_in_catalog'
           WHEN b.crm IS NULL THEN 'never_billed'
           WHEN c.customer_name IS DISTINCT FROM b.customer_name
             OR c.location IS DISTINCT FROM b.location
             OR c.credit_limit IS DISTINCT FROM b.credit_limit THEN 'differs'
       END AS status,
       c.customer_name AS catalog_name, c.location AS catalog_location,
       c.credit_limit AS catalog_limit,
       b.customer_name AS billed_name, b.location AS billed_location,
       b.credit_limit AS billed_limit
FROM $customers_in_force AS c FULL JOIN billed AS b USING (crm)
WHERE status IS NOT NULL
