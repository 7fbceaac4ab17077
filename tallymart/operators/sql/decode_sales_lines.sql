SELECT msg_partition, msg_offset, order_number, customer_name, crm, credit_limit, location,
       invoice_number, order_date, $clock_text AS order_time, product_name, product_code,
       quantity, weight, total_weight, price, total_price,
       day(order_date)::INTEGER AS day, week(order_date)::INTEGER AS week,
       month(order_date)::INTEGER AS month, year(order_date)::INTEGER AS year
FROM $decoded_messages
