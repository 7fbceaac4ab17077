SELECT invoice_number, product_code, order_date, total_amount, total_weight
FROM $stream_star_schema
WHERE table_name = 'sales'
