SELECT line_seq, invoice_number, product_code,
       total_price, (quantity * price::DECIMAL(28, 2))::DECIMAL(28, 2) AS expected_price,
       total_weight, (quantity * weight::DECIMAL(28, 3))::DECIMAL(28, 3) AS expected_weight,
       expected_price IS NOT NULL AND total_price IS DISTINCT FROM expected_price AS price_wrong,
       expected_weight IS NOT NULL AND total_weight IS DISTINCT FROM expected_weight AS weight_wrong
FROM transaction_log
WHERE price_wrong OR weight_wrong
