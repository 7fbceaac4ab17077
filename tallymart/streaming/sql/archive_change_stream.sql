SELECT msg_partition, msg_offset, msg_timestamp, msg_timestamp::DATE AS arrival_date,
       try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text,
       octet_length(msg_value)::INTEGER AS value_bytes
FROM topic_records
WHERE topic = 'postgres.public.transactions'
