SELECT o.*, concat_ws(',',
    CASE
        WHEN c.crm IS NULL THEN 'unknown_customer'
        WHEN (customer_name || location || credit_limit) IS NULL THEN 'incomplete_customer'
    END,
    CASE
        WHEN p.product_code IS NULL THEN 'unknown_product'
        WHEN (product_name || weight || price) IS NULL THEN 'incomplete_product'
    END,
    if(quantity IS NULL, 'no_quantity', NULL),
    if(ordered_at IS NULL, 'no_time', NULL)) AS problems
FROM order_lines AS o
LEFT JOIN $customers_in_force AS c USING (crm)
LEFT JOIN $products_in_force AS p USING (product_code)
WHERE problems != ''
