-- Voters per colour by latest valid vote; colours emptied by changes stay at 0.
WITH kept AS (
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts,
           split_part(msg_value, ',', 1) AS voter, split_part(msg_value, ',', 2) AS color
    FROM vote_lines
    WHERE regexp_full_match(msg_value, '[A-Za-z0-9_]+,[A-Za-z0-9_]+')
      AND split_part(msg_value, ',', 2) IN ('red', 'green', 'blue')
), latest AS (
    SELECT voter, color, kafka_ts FROM kept
    QUALIFY row_number() OVER (PARTITION BY voter ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
), counts AS (
    SELECT color, count(*) AS n FROM latest GROUP BY color
)
SELECT k.color, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (SELECT DISTINCT color FROM kept) k LEFT JOIN counts c ON k.color = c.color
