SELECT table_name, kept_rows IS NULL AS created, coalesce(kept_rows, 0) AS row_count,
       column_names, key_names
FROM (VALUES
    ('sales', NULL, 'invoice_number,order_date,product_code,total_amount,total_weight',
     'invoice_number,order_date,product_code'),
    ('time', NULL, 'day,month,order_date,order_time,week,year', 'order_date'),
    ('customer', (SELECT count(*) FROM staged_customers),
     'credit_limit,crm,customer_name,location', 'crm'),
    ('invoices', NULL, 'crm,invoice_number,order_date,total_amount',
     'crm,invoice_number,order_date'),
    ('logistics', NULL, 'crm,invoice_number,location,total_weight', 'crm,invoice_number,location'),
    ('products', NULL, 'product_code,product_name,weight', 'product_code'),
    ('inventory_track', (SELECT count(*) FROM staged_inventory),
     'order_date,product_code,total_quantity', 'order_date,product_code')
) AS tables(table_name, kept_rows, column_names, key_names)
