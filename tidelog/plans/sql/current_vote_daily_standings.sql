-- Voters per colour by latest valid vote, as it stood at the end of each UTC day with votes.
WITH kept AS (
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, CAST(kafka_ts AS DATE) AS day,
           split_part(msg_value, ',', 1) AS voter, split_part(msg_value, ',', 2) AS color
    FROM vote_lines
    WHERE regexp_full_match(msg_value, '[A-Za-z0-9_]+,[A-Za-z0-9_]+')
      AND split_part(msg_value, ',', 2) IN ('red', 'green', 'blue')
), days AS (
    SELECT DISTINCT day FROM kept
), latest AS (
    SELECT d.day, k.voter, k.color FROM days d JOIN kept k ON k.day <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, k.voter ORDER BY k.kafka_ts DESC, k.kafka_partition DESC, k.kafka_offset DESC) = 1
), seen AS (
    SELECT DISTINCT d.day, k.color FROM days d JOIN kept k ON k.day <= d.day
)
SELECT s.day, s.color, CAST(count(l.voter) AS BIGINT) AS count
FROM seen s LEFT JOIN latest l ON l.day = s.day AND l.color = s.color
GROUP BY s.day, s.color
