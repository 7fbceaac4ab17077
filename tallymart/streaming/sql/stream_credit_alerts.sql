WITH running AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start,
           sum(coalesce(total_price, 0))
               OVER (PARTITION BY crm, month_start ORDER BY written) AS amount
    FROM $accepted_messages
)
SELECT crm, month_start, msg_partition, msg_offset, invoice_number, credit_limit,
       amount::DECIMAL(28, 2) AS running_amount
FROM running
WHERE amount > credit_limit
QUALIFY row_number() OVER (PARTITION BY crm, month_start ORDER BY written) = 1
