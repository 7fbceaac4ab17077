WITH daily AS (
    SELECT product_code, order_date, sum(quantity) AS units
    FROM transaction_log
    WHERE COLUMNS(['product_code', 'order_date', 'quantity']) IS NOT NULL
    GROUP BY ALL
)
SELECT product_code, order_date + age::INTEGER AS demand_date,
       sum(if(age = 0, units, 0))::BIGINT AS units_day,
       sum(if(age < 7, units, 0))::BIGINT AS units_7d,
       sum(units)::BIGINT AS units_28d
FROM (SELECT *, unnest(range(28)) AS age FROM daily)
GROUP BY ALL
HAVING min(age) < 7
