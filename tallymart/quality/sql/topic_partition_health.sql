WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER in_order AS step,
           epoch_us(msg_timestamp) - epoch_us(lag(msg_timestamp) OVER in_order) AS rise
    FROM topic_records
    WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS record_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset - record_count + 1 AS missing_offsets,
       count(*) FILTER (step > 1) AS gap_count, count(*) FILTER (rise < 0) AS reversal_count,
       greatest(max(rise), 0) AS longest_silence_us,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM steps
GROUP BY topic, msg_partition
