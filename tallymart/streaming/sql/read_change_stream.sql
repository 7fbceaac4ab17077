SELECT msg_partition, msg_offset, msg_timestamp,
       hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM topic_records
WHERE topic = 'postgres.public.transactions'
