SELECT product_code, order_date, total_quantity
FROM $log_star
WHERE table_name = 'inventory_track'
