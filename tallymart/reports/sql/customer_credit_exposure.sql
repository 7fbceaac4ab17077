WITH daily AS (
    SELECT crm, order_date, coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS day_amount,
           arg_max(credit_limit, line_seq) AS day_limit
    FROM transaction_log
    WHERE crm IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT crm, order_date, day_amount,
       (sum(day_amount) OVER (in_time RANGE INTERVAL 29 DAY PRECEDING))::DECIMAL(28, 2) AS exposure,
       last_value(day_limit IGNORE NULLS) OVER in_time AS credit_limit,
       exposure > credit_limit AS over_limit
FROM daily
WINDOW in_time AS (PARTITION BY crm ORDER BY order_date)
