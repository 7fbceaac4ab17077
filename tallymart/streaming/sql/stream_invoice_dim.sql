SELECT invoice_number, order_date, crm, total_amount
FROM $stream_star_schema
WHERE table_name = 'invoices'
