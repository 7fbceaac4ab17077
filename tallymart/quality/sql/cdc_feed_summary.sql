SELECT 'postgres.' || source.schema || '.' || source."table" AS topic, op,
       CASE
           WHEN op IS NULL THEN 'tombstone'
           WHEN source.schema IS DISTINCT FROM 'public'
             OR source."table" IS DISTINCT FROM 'transactions' THEN 'excluded'
           WHEN op = 'd' THEN 'delete'
           WHEN op IN ('c', 'r', 'u') AND after IS NOT NULL THEN 'published'
           ELSE 'unusable'
       END AS outcome,
       count(*) AS event_count, count(DISTINCT source.lsn) AS position_count,
       min(source.lsn) AS first_lsn, max(source.lsn) AS last_lsn
FROM change_events
GROUP BY ALL
