SELECT CASE grouping(year, month, day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all'
       END AS grain,
       year, month, day, count(*) AS line_count,
       count(DISTINCT invoice_number) AS invoice_count, count(DISTINCT crm) AS customer_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(total_weight), 0)::DECIMAL(28, 3) AS total_weight
FROM $numbered_log JOIN $calendar_parts USING (line_seq, order_date)
GROUP BY ROLLUP (year, month, day)
