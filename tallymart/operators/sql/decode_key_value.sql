SELECT msg_partition, msg_offset,
       try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text
FROM topic_records
WHERE topic = 'postgres.public.transactions'
