WITH events AS (
    SELECT DISTINCT op, source.lsn, before, after FROM $sales_events
), images AS (
    SELECT 1::BIGINT AS sign, unnest(after) FROM events WHERE op IN ('c', 'r', 'u')
    UNION ALL
    SELECT -1, unnest(before) FROM events WHERE op IN ('u', 'd')
)
SELECT product_code, order_date, sum(sign)::BIGINT AS net_lines,
       coalesce(sum(sign * quantity), 0)::BIGINT AS net_quantity,
       coalesce(sum(sign * total_price), 0)::DECIMAL(28, 2) AS net_amount
FROM images
WHERE product_code IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
