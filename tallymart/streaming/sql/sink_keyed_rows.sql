SELECT crm, customer_name, credit_limit, location, msg_partition, msg_offset, msg_timestamp
FROM $accepted_messages
QUALIFY row_number() OVER (PARTITION BY crm ORDER BY written DESC) = 1
