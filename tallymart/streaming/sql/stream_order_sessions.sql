WITH timed AS (
    SELECT *, order_date + to_microseconds(order_time) AS ordered_at
    FROM $accepted_messages
    WHERE order_time IS NOT NULL
), paused AS (
    SELECT *, ordered_at - lag(ordered_at) OVER (PARTITION BY crm ORDER BY ordered_at) AS pause
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY crm ORDER BY ordered_at) AS session_no
    FROM paused
)
SELECT crm, min(ordered_at) AS session_start, max(ordered_at) AS session_end,
       count(*) AS line_count, count(DISTINCT invoice_number) AS invoice_count,
       coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(total_weight), 0)::DECIMAL(28, 3) AS total_weight
FROM numbered
GROUP BY crm, session_no
