WITH days AS (
    SELECT product_code, stock_date,
           sum(received)::BIGINT AS units_received, sum(sold)::BIGINT AS units_sold
    FROM (
        SELECT product_code, received_date AS stock_date, quantity AS received, 0 AS sold
        FROM stock_receipts
        UNION ALL
        SELECT product_code, order_date, 0, quantity FROM transaction_log
    )
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), running AS (
    SELECT *, (sum(units_received - units_sold) OVER in_time)::BIGINT AS stock_on_hand,
           sum(units_sold) OVER (in_time RANGE INTERVAL 27 DAYS PRECEDING) / 28 AS daily_demand
    FROM days
    WINDOW in_time AS (PARTITION BY product_code ORDER BY stock_date)
)
SELECT *, if(daily_demand > 0, greatest(stock_on_hand, 0) / daily_demand, NULL) AS days_of_cover
FROM running
