SELECT crm, customer_name, credit_limit, location
FROM $log_star
WHERE table_name = 'customer'
