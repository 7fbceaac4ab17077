SELECT invoice_number, order_date, product_code,
       total_amount::DOUBLE AS total_amount, total_weight::DOUBLE AS total_weight
FROM staged_sales
WHERE COLUMNS(*) IS NOT NULL
