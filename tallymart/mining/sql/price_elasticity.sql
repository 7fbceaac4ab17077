WITH fits AS (
    SELECT product_code, count(*) AS line_count, count(DISTINCT price) AS price_count,
           regr_slope(ln(quantity), ln(price)) AS elasticity,
           regr_intercept(ln(quantity), ln(price)) AS intercept
    FROM transaction_log
    WHERE product_code IS NOT NULL AND quantity > 0 AND price > 0
    GROUP BY product_code
    HAVING line_count >= 20 AND max(price) >= 1.01 * min(price)::DECIMAL(28, 2)
)
SELECT * REPLACE (
    if(abs(elasticity) < 1e-9, 0, elasticity) AS elasticity,
    if(abs(intercept) < 1e-9, 0, intercept) AS intercept
)
FROM fits
