SELECT product_code, order_date, sum(quantity)::BIGINT AS total_quantity
FROM $accepted_messages
GROUP BY ALL
