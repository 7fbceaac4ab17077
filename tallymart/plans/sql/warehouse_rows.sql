-- What the warehouse takes of the stacked staging tables that the caller names "staged".
SELECT CASE table_name
           WHEN 'sales' THEN 'sales_fact'
           WHEN 'invoices' THEN 'invoice_dimension'
           WHEN 'products' THEN 'product_dimension'
           ELSE table_name || '_dimension'
       END AS table_name,
       invoice_number, product_code, order_date, crm, location,
       total_amount::DOUBLE AS total_amount, total_weight::DOUBLE AS total_weight, total_quantity,
       NULL::DOUBLE AS payment_received, NULL::DOUBLE AS balance,
       customer_name, credit_limit::DOUBLE AS credit_limit, product_name, weight::DOUBLE AS weight,
       order_time, day::BIGINT AS day, week::BIGINT AS week,
       month::BIGINT AS month, year::BIGINT AS year
FROM staged
WHERE CASE staged.table_name
          WHEN 'sales' THEN
              product_code || invoice_number || order_date || total_amount || total_weight
          WHEN 'time' THEN '' || order_date || day || week || month || year
          WHEN 'customer' THEN crm || customer_name || credit_limit || location
          WHEN 'invoices' THEN crm || invoice_number || order_date || total_amount
          WHEN 'logistics' THEN crm || invoice_number || location || total_weight
          WHEN 'products' THEN product_code || product_name || weight
          WHEN 'inventory_track' THEN product_code || order_date || total_quantity
      END IS NOT NULL
