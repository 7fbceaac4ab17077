SELECT 'postgres.public.transactions' AS topic,
       * REPLACE ((order_date - DATE '1970-01-01')::INTEGER AS order_date)
FROM (
    SELECT source.lsn, unnest(after)
    FROM $sales_events
    WHERE op IN ('c', 'r', 'u') AND after IS NOT NULL
)
