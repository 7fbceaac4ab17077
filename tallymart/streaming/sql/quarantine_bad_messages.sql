WITH checked AS (
    SELECT *, concat_ws(',',
        if(crm IS NULL, 'crm', NULL),
        if(invoice_number IS NULL, 'invoice_number', NULL),
        if(location IS NULL, 'location', NULL),
        if(order_date IS NULL, 'order_date', NULL),
        if(product_code IS NULL, 'product_code', NULL)) AS missing
    FROM $decoded_messages
)
SELECT msg_partition, msg_offset, msg_timestamp,
       CASE
           WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
           WHEN NOT is_object THEN 'malformed'
           ELSE 'null_key'
       END AS reason,
       if(is_object, missing, NULL) AS null_columns, raw_text
FROM checked
WHERE missing != ''
