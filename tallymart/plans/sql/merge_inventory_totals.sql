WITH batch AS (
    SELECT product_code, order_date, sum(quantity) AS units
    FROM transaction_log
    WHERE product_code IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT product_code, order_date,
       coalesce(total_quantity + units, total_quantity, units)::BIGINT AS total_quantity,
       CASE
           WHEN batch.order_date IS NULL THEN 'kept'
           WHEN staged_inventory.order_date IS NULL THEN 'inserted'
           ELSE 'updated'
       END AS merge_action
FROM staged_inventory FULL JOIN batch USING (product_code, order_date)
