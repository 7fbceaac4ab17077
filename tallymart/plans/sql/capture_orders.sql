SELECT customer_name, crm, credit_limit, location, invoice_number,
       local_at::DATE AS order_date, epoch_us(local_at) - epoch_us(local_at::DATE) AS order_time,
       product_name, product_code, quantity,
       weight, try_cast(quantity * weight::DECIMAL(28, 3) AS DECIMAL(18, 3)) AS total_weight,
       price, try_cast(quantity * price::DECIMAL(28, 2) AS DECIMAL(18, 2)) AS total_price
FROM (SELECT *, ordered_at + INTERVAL 3 HOUR AS local_at FROM $assign_invoice_numbers)
LEFT JOIN $customers_in_force USING (crm)
LEFT JOIN $products_in_force USING (product_code)
