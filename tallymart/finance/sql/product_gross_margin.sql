WITH lots AS (
    SELECT product_code, date_trunc('month', received_date)::DATE AS booked, quantity,
           unit_cost::DECIMAL(28, 2) AS unit_cost,
           sum(quantity) OVER (PARTITION BY product_code ORDER BY received_date, receipt_id)
               - quantity AS ahead
    FROM stock_receipts
    WHERE COLUMNS(*) IS NOT NULL AND quantity > 0
), months AS (
    SELECT product_code, month_start, sum(quantity)::BIGINT AS units_sold,
           coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS revenue,
           greatest(sum(sum(quantity)) OVER (PARTITION BY product_code ORDER BY month_start), 0)
               AS needed
    FROM (
        SELECT product_code, date_trunc('month', order_date)::DATE AS month_start, quantity,
               total_price
        FROM transaction_log
        WHERE COLUMNS(['product_code', 'order_date', 'quantity']) IS NOT NULL
        UNION ALL
        SELECT product_code, booked, 0, 0 FROM lots
    )
    GROUP BY product_code, month_start
), drawn AS (
    SELECT m.*, quantity, unit_cost,
           least(greatest(needed - ahead, 0), coalesce(quantity, 0))::INTEGER AS used
    FROM months AS m
    LEFT JOIN lots AS l ON l.product_code = m.product_code AND booked <= month_start
), costed AS (
    SELECT product_code, month_start, units_sold, revenue,
           coalesce(sum(used * unit_cost), 0) AS cost,
           coalesce(sum((quantity - used) * unit_cost), 0) AS stock_value,
           (max(needed) - sum(used))::BIGINT AS uncosted_units
    FROM drawn
    GROUP BY ALL
)
SELECT product_code, month_start, units_sold, revenue,
       cost - lag(cost, 1, 0) OVER (PARTITION BY product_code ORDER BY month_start)
           AS cost_of_sales,
       revenue - cost_of_sales AS gross_margin, stock_value, uncosted_units
FROM costed
