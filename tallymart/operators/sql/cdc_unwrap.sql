SELECT ts_ms, source.lsn, unnest(after)
FROM change_events
WHERE op IN ('c', 'r', 'u') AND after IS NOT NULL
