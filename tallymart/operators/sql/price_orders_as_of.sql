WITH points AS (
    SELECT product_code, order_date + to_microseconds(order_time) AS local_at,
           arg_max(price, line_seq) AS price, max(line_seq) AS price_seq
    FROM transaction_log
    WHERE price IS NOT NULL AND order_date IS NOT NULL AND order_time BETWEEN 0 AND 86399999999
    GROUP BY ALL
)
SELECT o.*, price, price_seq, (quantity * price::DECIMAL(28, 2))::DECIMAL(28, 2) AS total_price
FROM order_lines o
ASOF LEFT JOIN points p
    ON o.product_code = p.product_code AND o.ordered_at + INTERVAL 3 HOUR >= p.local_at
