WITH shipments AS (
    SELECT location, order_date, invoice_number, crm, sum(total_weight) AS load
    FROM $numbered_log
    WHERE COLUMNS(['invoice_number', 'crm', 'location', 'order_date']) IS NOT NULL
    GROUP BY ALL
    HAVING load > 0
)
SELECT location, order_date, count(*) AS shipment_count, count(DISTINCT crm) AS customer_count,
       sum(load)::DECIMAL(28, 3) AS total_weight, max(load)::DECIMAL(28, 3) AS max_weight,
       median(load::DECIMAL(38, 4))::DOUBLE AS median_weight
FROM shipments
GROUP BY ALL
