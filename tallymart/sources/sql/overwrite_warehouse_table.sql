SELECT invoice_number, order_date, product_code,
       total_amount::DOUBLE AS total_amount, total_weight::DOUBLE AS total_weight
FROM $backfill_star_schema
WHERE table_name = 'sales' AND total_amount IS NOT NULL AND total_weight IS NOT NULL
