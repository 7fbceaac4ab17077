WITH entries AS (
    SELECT crm, date_trunc('month', order_date)::DATE AS booked, total_amount AS debit, 0 AS credit
    FROM $billed_invoices
    UNION ALL
    SELECT crm, date_trunc('month', paid_at + INTERVAL 3 HOUR)::DATE, 0, amount
    FROM (SELECT DISTINCT * FROM payments)
    WHERE COLUMNS(['crm', 'paid_at', 'amount']) IS NOT NULL
), months AS (
    SELECT crm, booked AS month_start FROM entries
    UNION
    SELECT crm, unnest(generate_series(min(booked), DATE '2025-01-01', INTERVAL 1 MONTH))::DATE
    FROM entries GROUP BY crm
)
SELECT crm, month_start,
       sum(if(booked < month_start, debit - credit, 0))::DECIMAL(28, 2) AS opening_balance,
       sum(if(booked = month_start, debit, 0))::DECIMAL(28, 2) AS invoiced,
       sum(if(booked = month_start, credit, 0))::DECIMAL(28, 2) AS paid,
       sum(debit - credit)::DECIMAL(28, 2) AS closing_balance
FROM months JOIN entries USING (crm)
WHERE booked <= month_start
GROUP BY crm, month_start
HAVING opening_balance != 0 OR max(booked) = month_start
