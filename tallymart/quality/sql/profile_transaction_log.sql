WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (line_seq))::VARCHAR FROM transaction_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS alike FROM cells
)
SELECT column_name, count(alike) AS row_count, count(alike) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, coalesce(max(alike), 0) AS top_count,
       if(column_type = 'VARCHAR', count(*) FILTER (value = ''), NULL) AS empty_count,
       if(column_type = 'VARCHAR', max(length(value)), NULL)::INTEGER AS max_length
FROM (DESCRIBE transaction_log) LEFT JOIN counted USING (column_name)
WHERE column_name != 'line_seq'
GROUP BY column_name, column_type
