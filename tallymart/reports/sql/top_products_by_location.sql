WITH sales AS (
    SELECT location, date_trunc('month', order_date)::DATE AS month_start, product_code,
           coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS total_amount
    FROM transaction_log
    WHERE COLUMNS(['location', 'order_date', 'product_code']) IS NOT NULL
    GROUP BY ALL
)
SELECT location, month_start,
       (row_number() OVER (market ORDER BY total_amount DESC, product_code))::INTEGER AS sales_rank,
       product_code, total_amount,
       CASE WHEN sum(total_amount) OVER market > 0 THEN
           total_amount::DOUBLE / (sum(total_amount) OVER market)::DOUBLE
       END AS amount_share
FROM sales
WINDOW market AS (PARTITION BY location, month_start)
QUALIFY sales_rank <= 5
