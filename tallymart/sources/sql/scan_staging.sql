SELECT table_name, invoice_number, product_code, order_date, crm, location,
       total_amount::DECIMAL(28, 2) AS total_amount,
       total_weight::DECIMAL(28, 3) AS total_weight,
       total_quantity::BIGINT AS total_quantity,
       customer_name, credit_limit, product_name, weight, order_time, day, week, month, year
FROM (
    SELECT 'sales' AS table_name, * FROM staged_sales
    UNION ALL BY NAME SELECT 'time' AS table_name, * FROM staged_time
    UNION ALL BY NAME SELECT 'customer' AS table_name, * FROM staged_customers
    UNION ALL BY NAME SELECT 'invoices' AS table_name, * FROM staged_invoices
    UNION ALL BY NAME SELECT 'logistics' AS table_name, * FROM staged_logistics
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM $products_in_force
    UNION ALL BY NAME SELECT 'inventory_track' AS table_name, * FROM staged_inventory
)
