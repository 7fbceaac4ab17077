SELECT invoice_number, product_code, order_date, total_amount, total_weight
FROM $log_star
WHERE table_name = 'sales'
