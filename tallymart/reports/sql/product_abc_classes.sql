WITH ranked AS (
    SELECT product_code, sum(total_price)::DECIMAL(28, 2) AS total_amount,
           row_number() OVER best_first AS sales_rank,
           sum(total_amount) OVER best_first AS so_far, sum(total_amount) OVER () AS grand_total
    FROM transaction_log
    WHERE product_code IS NOT NULL
    GROUP BY product_code
    HAVING total_amount > 0
    WINDOW best_first AS (ORDER BY total_amount DESC, product_code)
)
SELECT product_code, total_amount, sales_rank,
       so_far::DOUBLE / grand_total::DOUBLE AS cumulative_share,
       CASE
           WHEN 100 * (so_far - total_amount) < 80 * grand_total THEN 'A'
           WHEN 100 * (so_far - total_amount) < 95 * grand_total THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
