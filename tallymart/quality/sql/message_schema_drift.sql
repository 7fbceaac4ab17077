WITH fields AS (
    SELECT msg_partition, msg_offset, msg_timestamp, key, arg_max(type, id) AS type
    FROM $parsed_messages, json_each(CASE WHEN is_object THEN raw_text END)
    GROUP BY ALL
), declared_names AS (
    SELECT replace(column_name, 'line_seq', 'order_number') FROM (DESCRIBE transaction_log)
)
SELECT key AS field_name,
       CASE
           WHEN type = 'VARCHAR' THEN 'string'
           WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(type)
       END AS json_type,
       key IN (FROM declared_names) AS declared,
       count(*) AS message_count, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM fields
GROUP BY key, json_type
