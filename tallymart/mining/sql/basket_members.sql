-- One row per basket and product bought in it.
SELECT DISTINCT (invoice_number, crm, order_date) AS basket, product_code
FROM $numbered_log
WHERE quantity > 0 AND COLUMNS(['invoice_number', 'crm', 'order_date', 'product_code']) IS NOT NULL
