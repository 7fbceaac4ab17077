WITH sales AS (
    SELECT invoice_number, sum(total_amount)::DECIMAL(28, 2) AS sales_amount,
           sum(total_weight)::DECIMAL(28, 3) AS sales_weight
    FROM staged_sales GROUP BY ALL
), invoices AS (
    SELECT invoice_number, sum(total_amount)::DECIMAL(28, 2) AS invoice_amount
    FROM staged_invoices GROUP BY ALL
), logistics AS (
    SELECT invoice_number, sum(total_weight)::DECIMAL(28, 3) AS logistics_weight
    FROM staged_logistics GROUP BY ALL
)
SELECT invoice_number, sales_amount, invoice_amount, sales_weight, logistics_weight,
       sales_amount IS DISTINCT FROM invoice_amount AS amount_differs,
       sales_weight IS DISTINCT FROM logistics_weight AS weight_differs
FROM sales FULL JOIN invoices USING (invoice_number) FULL JOIN logistics USING (invoice_number)
WHERE amount_differs OR weight_differs
