SELECT msg_partition, msg_offset, invoice_number, product_code,
       line.price, listed.price AS list_price,
       CASE
           WHEN listed.product_code IS NULL THEN 'unknown_product'
           WHEN line.price IS NULL OR listed.price IS NULL THEN 'no_price'
           WHEN 10 * abs(line.price::DECIMAL(28, 2) - listed.price) > abs(listed.price)
               THEN 'off_list'
       END AS finding
FROM $accepted_messages AS line
LEFT JOIN $products_in_force AS listed USING (product_code)
WHERE finding IS NOT NULL
