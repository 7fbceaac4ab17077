WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'staged_sales', 'invoice_number', invoice_number::VARCHAR
    FROM staged_sales ANTI JOIN staged_invoices USING (invoice_number)
    UNION ALL SELECT 'staged_logistics', 'invoice_number', invoice_number::VARCHAR
    FROM staged_logistics ANTI JOIN staged_invoices USING (invoice_number)
    UNION ALL SELECT 'staged_invoices', 'crm', crm
    FROM staged_invoices ANTI JOIN staged_customers USING (crm)
    UNION ALL SELECT 'staged_logistics', 'crm', crm
    FROM staged_logistics ANTI JOIN staged_customers USING (crm)
    UNION ALL SELECT 'staged_sales', 'product_code', product_code
    FROM staged_sales ANTI JOIN product_catalog USING (product_code)
    UNION ALL SELECT 'staged_inventory', 'product_code', product_code
    FROM staged_inventory ANTI JOIN product_catalog USING (product_code)
    UNION ALL SELECT 'staged_sales', 'order_date', order_date::VARCHAR
    FROM staged_sales ANTI JOIN staged_time USING (order_date)
    UNION ALL SELECT 'staged_invoices', 'order_date', order_date::VARCHAR
    FROM staged_invoices ANTI JOIN staged_time USING (order_date)
    UNION ALL SELECT 'staged_inventory', 'order_date', order_date::VARCHAR
    FROM staged_inventory ANTI JOIN staged_time USING (order_date)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
