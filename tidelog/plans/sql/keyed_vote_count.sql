-- Every counted keyed vote per colour.
WITH kept AS (
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, msg_key AS voter, lower(msg_value) AS color
    FROM keyed_votes
    WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL AND lower(msg_value) IN ('red', 'green', 'blue')
)
SELECT color, CAST(count(*) AS BIGINT) AS count FROM kept GROUP BY color
