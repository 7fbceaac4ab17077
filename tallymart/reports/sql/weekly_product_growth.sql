WITH weekly AS (
    SELECT product_code, date_trunc('week', order_date)::DATE AS week_start,
           isoyear(order_date)::INTEGER AS iso_year, week(order_date)::INTEGER AS iso_week,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS total_amount
    FROM transaction_log
    WHERE product_code IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT weekly.*, coalesce(earlier.total_amount, 0) AS previous_amount,
       CASE WHEN previous_amount > 0 THEN
           (weekly.total_amount - previous_amount)::DOUBLE / previous_amount::DOUBLE
       END AS growth
FROM weekly
LEFT JOIN weekly AS earlier
    ON earlier.product_code = weekly.product_code AND earlier.week_start = weekly.week_start - 7
