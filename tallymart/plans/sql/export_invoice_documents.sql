WITH products AS (
    SELECT invoice_number, crm, order_date, product_code,
           sum(quantity)::BIGINT AS quantity, sum(total_price)::DECIMAL(28, 2) AS amount,
           max(line_seq) AS last_seq, arg_max_null(customer_name, line_seq) AS customer_name
    FROM $numbered_log
    WHERE COLUMNS(['invoice_number', 'crm', 'order_date', 'product_code']) IS NOT NULL
    GROUP BY ALL
)
SELECT invoice_number, crm, order_date, arg_max_null(customer_name, last_seq) AS customer_name,
       sum(amount)::DECIMAL(28, 2) AS total_amount,
       list(struct_pack(product_code, quantity, amount) ORDER BY product_code) AS lines
FROM products
GROUP BY ALL
