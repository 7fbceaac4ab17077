WITH captured AS (
    SELECT $label_number AS invoice_number, product_code, order_date, min(ts_ms) AS captured_ms
    FROM (SELECT ts_ms, unnest(after) FROM $sales_events WHERE op = 'c')
    GROUP BY ALL
), published AS (
    SELECT invoice_number, product_code, order_date,
           floor(epoch_us(min(msg_timestamp)) * 0.001)::BIGINT AS published_ms
    FROM $decoded_messages
    GROUP BY ALL
)
SELECT *, published_ms - captured_ms AS latency_ms
FROM (FROM captured WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN published USING (invoice_number, product_code, order_date)
