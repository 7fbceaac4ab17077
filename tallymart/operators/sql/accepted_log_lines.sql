-- The log lines that have all keys; "written" gives their order.
SELECT *, line_seq AS written
FROM $numbered_log
WHERE COLUMNS(['invoice_number', 'order_date', 'crm', 'location', 'product_code']) IS NOT NULL
