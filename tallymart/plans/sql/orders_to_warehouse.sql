WITH lines AS (
    SELECT * REPLACE ($label_number AS invoice_number)
    FROM (FROM transaction_log UNION ALL BY NAME FROM $capture_orders)
)
SELECT invoice_number, crm, order_date, sum(total_price)::DOUBLE AS total_amount,
       NULL::DOUBLE AS payment_received, NULL::DOUBLE AS balance
FROM lines
WHERE COLUMNS(['invoice_number', 'order_date', 'crm', 'location', 'product_code']) IS NOT NULL
GROUP BY ALL
HAVING total_amount IS NOT NULL
