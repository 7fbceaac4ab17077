WITH tables(table_name, names) AS (VALUES
    ('sales_fact',
     ['invoice_number', 'order_date', 'product_code', 'total_amount', 'total_weight']),
    ('time_dimension', ['order_date', 'day', 'month', 'order_time', 'week', 'year']),
    ('customer_dimension', ['crm', 'credit_limit', 'customer_name', 'location']),
    ('invoice_dimension',
     ['invoice_number', 'crm', 'order_date', 'total_amount', 'payment_received', 'balance']),
    ('logistics_dimension', ['invoice_number', 'crm', 'location', 'total_weight']),
    ('product_dimension', ['product_code', 'product_name', 'weight']),
    ('inventory_track_dimension', ['product_code', 'order_date', 'total_quantity'])
)
SELECT table_name, column_name, list_position(names, column_name) AS ordinal,
       CASE
           WHEN column_name = 'order_date' THEN 'date'
           WHEN column_name IN ('invoice_number', 'day', 'week', 'month', 'year', 'total_quantity')
               THEN 'bigint'
           WHEN column_name IN ('total_amount', 'total_weight', 'weight', 'credit_limit',
                                'payment_received', 'balance') THEN 'double'
           ELSE 'string'
       END AS data_type,
       column_name NOT IN ('order_time', 'payment_received', 'balance') AS required,
       table_name != 'inventory_track_dimension' AS created,
       if(table_name = 'inventory_track_dimension',
          (SELECT count(*) FROM staged_inventory WHERE COLUMNS(*) IS NOT NULL), 0) AS row_count
FROM (SELECT *, unnest(names) AS column_name FROM tables)
