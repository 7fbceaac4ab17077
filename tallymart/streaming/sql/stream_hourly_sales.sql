SELECT order_date + to_hours(order_time // 3600000000) AS hour_start, location,
       count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(total_weight), 0)::DECIMAL(28, 3) AS total_weight
FROM $accepted_messages
WHERE order_time IS NOT NULL
GROUP BY ALL
