-- Within one batch, the copy that arrived first is the one passed on.
SELECT sha256(msg_value) AS value_sha256, msg_partition, msg_offset,
       invoice_number, product_code, order_date, quantity, total_price
FROM $decoded_messages
WHERE msg_value IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY msg_value ORDER BY msg_timestamp, msg_partition, msg_offset)
