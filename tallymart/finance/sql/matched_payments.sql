-- Each payment once, with the order_date of its invoice; null if it matches none.
SELECT p.*, min(i.order_date) AS order_date
FROM (SELECT DISTINCT * REPLACE ($label_number AS invoice_number) FROM payments) AS p
LEFT JOIN $billed_invoices AS i
    ON i.invoice_number = if(p.amount IS NULL, NULL, p.invoice_number) AND i.crm = p.crm
GROUP BY ALL
