-- Running colour total after each valid delimited vote, in arrival order.
WITH kept AS (
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts,
           split_part(msg_value, ',', 1) AS voter, split_part(msg_value, ',', 2) AS color
    FROM vote_lines
    WHERE regexp_full_match(msg_value, '[A-Za-z0-9_]+,[A-Za-z0-9_]+')
      AND split_part(msg_value, ',', 2) IN ('red', 'green', 'blue')
)
SELECT kafka_partition, kafka_offset, color,
       CAST(count(*) OVER (PARTITION BY color ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM kept
