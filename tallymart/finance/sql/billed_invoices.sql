SELECT invoice_number, crm, order_date, sum(total_price) AS total_amount
FROM $accepted_log_lines
GROUP BY ALL
HAVING total_amount IS NOT NULL
