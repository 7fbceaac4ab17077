SELECT invoice_number, count(DISTINCT (crm, order_date)) AS use_count,
       count(DISTINCT crm) AS customer_count, count(DISTINCT label) AS label_count,
       min(order_date) AS first_date, max(order_date) AS last_date, count(*) AS line_count
FROM $numbered_log
WHERE COLUMNS(['invoice_number', 'crm', 'order_date']) IS NOT NULL
GROUP BY ALL
HAVING use_count > 1
