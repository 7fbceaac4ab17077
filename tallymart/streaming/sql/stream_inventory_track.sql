SELECT product_code, order_date, total_quantity
FROM $stream_star_schema
WHERE table_name = 'inventory_track'
