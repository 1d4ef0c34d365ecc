-- Running colour total after each counted keyed vote, in arrival order.
WITH kept AS (
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, msg_key AS voter, lower(msg_value) AS color
    FROM keyed_votes
    WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL AND lower(msg_value) IN ('red', 'green', 'blue')
)
SELECT kafka_partition, kafka_offset, color,
       CAST(count(*) OVER (PARTITION BY color ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM kept
