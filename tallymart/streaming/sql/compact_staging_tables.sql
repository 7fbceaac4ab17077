SELECT table_name, count(staged.table_name) AS row_count,
       sum(total_amount)::DECIMAL(28, 2) AS total_amount,
       sum(total_weight)::DECIMAL(28, 3) AS total_weight,
       sum(total_quantity)::BIGINT AS total_quantity
FROM unnest(['sales', 'time', 'customer', 'invoices', 'logistics', 'products', 'inventory_track'])
    AS tables(table_name)
LEFT JOIN $stream_star_schema AS staged USING (table_name)
GROUP BY ALL
