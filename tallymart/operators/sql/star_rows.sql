-- The seven staging tables, stacked, of the accepted lines that the caller names "lines".
SELECT table_name, invoice_number, product_code, order_date, crm, location,
       total_amount::DECIMAL(28, 2) AS total_amount,
       total_weight::DECIMAL(28, 3) AS total_weight,
       total_quantity::BIGINT AS total_quantity,
       customer_name, credit_limit, product_name, weight, order_time, day, week, month, year
FROM (
    SELECT 'sales' AS table_name, invoice_number, product_code, order_date,
           sum(total_price) AS total_amount, sum(total_weight) AS total_weight
    FROM lines GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'invoices' AS table_name, invoice_number, order_date, crm,
           sum(total_price) AS total_amount
    FROM lines GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'logistics' AS table_name, invoice_number, crm, location,
           sum(total_weight) AS total_weight
    FROM lines GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'inventory_track' AS table_name, product_code, order_date,
           sum(quantity) AS total_quantity
    FROM lines GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'customer' AS table_name, crm, customer_name, credit_limit, location
    FROM lines QUALIFY row_number() OVER (PARTITION BY crm ORDER BY written DESC) = 1
    UNION ALL BY NAME
    SELECT 'products' AS table_name, product_code, product_name, weight
    FROM lines QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY written DESC) = 1
    UNION ALL BY NAME
    SELECT 'time' AS table_name, order_date, $clock_text AS order_time,
           day(order_date)::INTEGER AS day, week(order_date)::INTEGER AS week,
           month(order_date)::INTEGER AS month, year(order_date)::INTEGER AS year
    FROM lines QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY written DESC) = 1
)
