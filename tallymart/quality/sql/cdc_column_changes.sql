SELECT lsn, after.invoice_number, after.product_code,
       coalesce(array_to_string([
           name FOR name IN list_sort(json_keys(to_json(after)))
           IF (to_json(before) -> name) IS DISTINCT FROM (to_json(after) -> name)
       ], ','), '') AS changed_columns,
       after.quantity::BIGINT - before.quantity AS quantity_change,
       (after.total_price::DECIMAL(19, 2) - before.total_price)::DECIMAL(19, 2) AS amount_change
FROM (
    SELECT DISTINCT source.lsn, before, after
    FROM $sales_events
    WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
)
