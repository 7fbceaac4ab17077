SELECT invoice_number, crm, location, total_weight
FROM $log_star
WHERE table_name = 'logistics'
