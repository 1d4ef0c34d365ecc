-- Purchases with the final profile table; misses dropped.
WITH p AS (
    SELECT DISTINCT msg_key, msg_value, kafka_partition, kafka_offset, kafka_ts
    FROM purchase_log WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
), live AS (
    SELECT msg_key, msg_value FROM (
        SELECT * FROM profile_changes WHERE msg_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1)
    WHERE msg_value IS NOT NULL
)
SELECT p.kafka_partition, p.kafka_offset, p.msg_key,
       'Purchase=' || p.msg_value || ',UserInfo=[' || l.msg_value || ']' AS msg_value
FROM p JOIN live l ON p.msg_key = l.msg_key
