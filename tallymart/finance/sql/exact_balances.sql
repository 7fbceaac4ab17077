SELECT invoice_number, crm, order_date, total_amount,
       coalesce(sum(amount), 0) AS payment_received,
       total_amount - coalesce(sum(amount), 0) AS balance
FROM $billed_invoices
LEFT JOIN $matched_payments USING (invoice_number, crm, order_date)
GROUP BY invoice_number, crm, order_date, total_amount
