-- The log with each invoice's number in place of its label.
SELECT * REPLACE ($label_number AS invoice_number), invoice_number AS label FROM transaction_log
