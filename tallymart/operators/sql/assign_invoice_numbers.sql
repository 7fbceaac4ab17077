WITH issued AS (SELECT coalesce(max(invoice_number), 0) FROM $numbered_log)
SELECT *, printf('INV%05d', (FROM issued)::HUGEINT + dense_rank() OVER (ORDER BY order_key))
    AS invoice_number
FROM order_lines
