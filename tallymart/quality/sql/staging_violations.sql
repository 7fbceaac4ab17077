WITH staged AS (
    SELECT 'staged_sales' AS table_name, to_json(t) AS cells, * FROM staged_sales t
    UNION ALL BY NAME
    SELECT 'staged_invoices' AS table_name, to_json(t) AS cells, * FROM staged_invoices t
    UNION ALL BY NAME
    SELECT 'staged_logistics' AS table_name, to_json(t) AS cells, * FROM staged_logistics t
    UNION ALL BY NAME
    SELECT 'staged_inventory' AS table_name, to_json(t) AS cells, * FROM staged_inventory t
    UNION ALL BY NAME
    SELECT 'staged_customers' AS table_name, to_json(t) AS cells, * FROM staged_customers t
    UNION ALL BY NAME
    SELECT 'staged_time' AS table_name, to_json(t) AS cells, * FROM staged_time t
)
SELECT table_name, invoice_number, product_code, order_date, crm, location,
       array_to_string([
           name FOR name IN list_sort(json_keys(cells))
           IF name != 'order_time' AND (cells ->> name) IS NULL
       ], ',') AS null_columns
FROM staged
WHERE null_columns != ''
