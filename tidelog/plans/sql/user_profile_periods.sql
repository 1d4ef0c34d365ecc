-- Each profile version with the time from which and until which it was live.
WITH r AS (
    SELECT DISTINCT * FROM profile_changes WHERE msg_key IS NOT NULL
), periods AS (
    SELECT *, lead(kafka_ts) OVER (PARTITION BY msg_key ORDER BY kafka_ts, kafka_partition, kafka_offset) AS valid_to FROM r
)
SELECT kafka_partition, kafka_offset, msg_key AS "user", msg_value AS profile, kafka_ts AS valid_from, valid_to
FROM periods WHERE msg_value IS NOT NULL
