WITH events AS $sales_events, actions AS (
    SELECT source.lsn, true AS is_put, unnest(after) FROM events WHERE op IN ('c', 'r', 'u')
    UNION ALL
    SELECT source.lsn, false, unnest(before) FROM events WHERE op IN ('u', 'd')
)
SELECT invoice_number, product_code, crm, order_date, quantity, total_price, lsn
FROM actions
WHERE COLUMNS(['lsn', 'invoice_number', 'product_code']) IS NOT NULL
QUALIFY is_put AND 1 = row_number() OVER (
    PARTITION BY invoice_number, product_code
    ORDER BY lsn DESC, is_put DESC, order_date DESC NULLS LAST, quantity DESC NULLS LAST,
             total_price DESC NULLS LAST, crm DESC NULLS LAST)
