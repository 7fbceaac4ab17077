SELECT invoice_number, crm, order_date, total_amount::DOUBLE AS total_amount,
       NULL::DOUBLE AS payment_received, NULL::DOUBLE AS balance
FROM staged_invoices
