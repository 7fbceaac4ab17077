SELECT crm, product_code, line_seq, invoice_number, order_date, quantity, price,
       count(*) OVER same_key AS write_count
FROM transaction_log
WHERE crm IS NOT NULL AND product_code IS NOT NULL
WINDOW same_key AS (PARTITION BY crm, product_code)
QUALIFY line_seq = max(line_seq) OVER same_key
