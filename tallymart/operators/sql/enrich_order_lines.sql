SELECT product_code, crm, order_key, quantity, ordered_at,
       customer_name, location, credit_limit, product_name, weight, price
FROM order_lines
LEFT JOIN $customers_in_force USING (crm)
LEFT JOIN $products_in_force USING (product_code)
