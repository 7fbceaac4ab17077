WITH buyers AS (
    SELECT invoice_number, order_date, min(crm) AS crm FROM staged_invoices GROUP BY ALL
)
SELECT grouping(year, location, product_code)::INTEGER AS cube_level,
       year, month, location, product_code, count(*) AS fact_rows,
       sum(total_amount)::DECIMAL(28, 2) AS total_amount,
       sum(total_weight)::DECIMAL(28, 3) AS total_weight
FROM staged_sales
LEFT JOIN staged_time USING (order_date)
LEFT JOIN buyers USING (invoice_number, order_date)
LEFT JOIN staged_customers USING (crm)
GROUP BY CUBE ((year, month), location, product_code)
HAVING fact_rows > 0
