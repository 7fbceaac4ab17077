SELECT invoice_number, order_date, crm, total_amount
FROM $log_star
WHERE table_name = 'invoices'
