SELECT * EXCLUDE (line_seq) REPLACE (
           credit_limit::DOUBLE AS credit_limit,
           weight::DOUBLE AS weight, total_weight::DOUBLE AS total_weight,
           price::DOUBLE AS price, total_price::DOUBLE AS total_price
       ),
       $clock_text || printf('.%06d', order_time % 1000000) AS time_of_day
FROM transaction_log
WHERE coalesce(order_time, 0) BETWEEN 0 AND 86399999999
  AND greatest(length(customer_name), length(crm), length(location), length(invoice_number),
               length(product_name), length(product_code), 0) <= 255
