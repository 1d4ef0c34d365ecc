-- Every valid delimited vote per colour.
WITH kept AS (
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts,
           split_part(msg_value, ',', 1) AS voter, split_part(msg_value, ',', 2) AS color
    FROM vote_lines
    WHERE regexp_full_match(msg_value, '[A-Za-z0-9_]+,[A-Za-z0-9_]+')
      AND split_part(msg_value, ',', 2) IN ('red', 'green', 'blue')
)
SELECT color, CAST(count(*) AS BIGINT) AS count FROM kept GROUP BY color
