WITH logged AS (
    SELECT order_date, invoice_number, crm, product_code, quantity, total_price FROM $numbered_log
), sent AS (
    SELECT order_date, invoice_number, crm, product_code, quantity, total_price
    FROM $decoded_messages
), sides AS (
    SELECT 'log' AS side, * FROM logged
    UNION ALL SELECT 'topic', * FROM sent
    UNION ALL SELECT 'both', * FROM (FROM logged INTERSECT ALL FROM sent)
)
SELECT order_date,
       count(*) FILTER (side = 'log') AS log_lines,
       count(*) FILTER (side = 'topic') AS topic_lines,
       count(*) FILTER (side = 'both') AS matched_lines,
       log_lines - matched_lines AS missing_lines, topic_lines - matched_lines AS extra_lines,
       coalesce(sum(CASE side WHEN 'topic' THEN total_price WHEN 'log' THEN -total_price END), 0)
           ::DECIMAL(28, 2) AS amount_difference
FROM sides
GROUP BY order_date
