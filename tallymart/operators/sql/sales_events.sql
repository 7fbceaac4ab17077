SELECT * FROM change_events WHERE source.schema = 'public' AND source."table" = 'transactions'
