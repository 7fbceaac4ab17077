WITH lines AS (
    SELECT *,
           row_number() OVER (PARTITION BY crm ORDER BY line_seq)
           - row_number() OVER (PARTITION BY crm, customer_name, credit_limit, location
                                ORDER BY line_seq) AS run
    FROM transaction_log
    WHERE COLUMNS(['crm', 'customer_name', 'credit_limit', 'location']) IS NOT NULL
), versions AS (
    SELECT crm, customer_name, credit_limit, location, run, min(line_seq) AS from_seq,
           arg_min_null(order_date, line_seq) AS from_date, count(*) AS line_count
    FROM lines
    GROUP BY ALL
)
SELECT crm, (row_number() OVER in_order)::INTEGER AS version_no,
       customer_name, credit_limit, location, from_seq, lead(from_seq) OVER in_order AS to_seq,
       from_date, to_seq IS NULL AS is_current, line_count
FROM versions
WINDOW in_order AS (PARTITION BY crm ORDER BY from_seq)
