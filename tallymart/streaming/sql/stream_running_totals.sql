SELECT table_name, invoice_number, product_code, order_date, crm, location,
       total_amount, total_weight, total_quantity
FROM $stream_star_schema
WHERE table_name IN ('sales', 'invoices', 'logistics', 'inventory_track')
