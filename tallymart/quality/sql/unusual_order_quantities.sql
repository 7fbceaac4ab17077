WITH centred AS (
    SELECT line_seq, product_code, quantity,
           median(quantity::DOUBLE) OVER (PARTITION BY product_code) AS median_quantity
    FROM transaction_log
    WHERE product_code IS NOT NULL AND quantity > 0
    QUALIFY count(*) OVER (PARTITION BY product_code) >= 10
)
SELECT *, median(abs(quantity - median_quantity)) OVER (PARTITION BY product_code) AS deviation,
       (quantity - median_quantity) / greatest(deviation, 1) AS score
FROM centred
QUALIFY score > 10
