SELECT invoice_number, order_date, crm, printf('INV%05d', invoice_number) AS label
FROM staged_invoices
