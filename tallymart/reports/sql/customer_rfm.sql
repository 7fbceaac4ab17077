WITH customers AS (
    SELECT crm, (DATE '2025-01-31' - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_date) AS order_days,
           coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS total_amount,
           count(*) OVER () AS n
    FROM transaction_log
    WHERE crm IS NOT NULL AND order_date <= DATE '2025-01-31'
    GROUP BY crm
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // n)::INTEGER AS spend_score
FROM customers
