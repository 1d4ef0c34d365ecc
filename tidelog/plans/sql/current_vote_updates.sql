-- Voters on a colour just after each vote that moves a voter.
WITH kept AS (
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts,
           split_part(msg_value, ',', 1) AS voter, split_part(msg_value, ',', 2) AS color
    FROM vote_lines
    WHERE regexp_full_match(msg_value, '[A-Za-z0-9_]+,[A-Za-z0-9_]+')
      AND split_part(msg_value, ',', 2) IN ('red', 'green', 'blue')
), moved AS (
    SELECT * FROM (
        SELECT *, lag(color) OVER (PARTITION BY voter ORDER BY kafka_ts, kafka_partition, kafka_offset) AS prev FROM kept)
    WHERE prev IS NULL OR prev <> color
), deltas AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, voter, color, 1 AS delta FROM moved
    UNION ALL
    SELECT kafka_partition, kafka_offset, kafka_ts, voter, prev AS color, -1 AS delta FROM moved WHERE prev IS NOT NULL
)
SELECT kafka_partition, kafka_offset, color,
       CAST(sum(delta) OVER (PARTITION BY color ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM deltas
