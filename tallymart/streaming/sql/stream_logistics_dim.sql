SELECT invoice_number, crm, location, total_weight
FROM $stream_star_schema
WHERE table_name = 'logistics'
