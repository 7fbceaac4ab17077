SELECT order_date, count(*) AS line_count, count(*) FILTER (delay > 0) AS late_count,
       coalesce(sum(total_price) FILTER (delay <= 0), 0)::DECIMAL(28, 2) AS closing_amount,
       coalesce(sum(total_price) FILTER (delay > 0), 0)::DECIMAL(28, 2) AS late_amount,
       coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS restated_amount,
       greatest(max(delay), 0)::INTEGER AS max_days_late
FROM (
    SELECT *, (msg_timestamp + INTERVAL 3 HOUR)::DATE - order_date AS delay FROM $accepted_messages
)
GROUP BY order_date
