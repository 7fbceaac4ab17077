SELECT msg_partition, msg_offset, order_date AS epoch_days,
       DATE '1970-01-01' + order_date AS order_date
FROM $parsed_messages
