-- Live users: the last profile per key, deleted users removed.
SELECT msg_key AS "user", msg_value AS profile, kafka_partition, kafka_offset, kafka_ts
FROM (
    SELECT * FROM profile_changes WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1)
WHERE msg_value IS NOT NULL
