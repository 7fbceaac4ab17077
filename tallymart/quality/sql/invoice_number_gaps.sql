SELECT invoice_number + 1 AS gap_start, next_number - 1 AS gap_end,
       next_number - invoice_number - 1 AS missing_count
FROM (
    SELECT invoice_number, lead(invoice_number) OVER (ORDER BY invoice_number) AS next_number
    FROM $numbered_log
)
WHERE next_number - invoice_number > 1
