-- The decoded messages that have all keys; "written" gives their order.
SELECT *, (msg_timestamp, msg_partition, msg_offset) AS written
FROM $decoded_messages
WHERE COLUMNS(['invoice_number', 'order_date', 'crm', 'location', 'product_code']) IS NOT NULL
