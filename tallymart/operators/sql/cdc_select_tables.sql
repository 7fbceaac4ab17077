SELECT 'postgres.public.transactions' AS topic, op, ts_ms, source.lsn FROM $sales_events
