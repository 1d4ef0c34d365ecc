-- Purchases with the profile live at arrival; misses dropped.
WITH p AS (
    SELECT DISTINCT msg_key, msg_value, kafka_partition, kafka_offset, kafka_ts
    FROM purchase_log WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
), merged AS (
    SELECT msg_key, kafka_ts, 1 AS side, kafka_partition, kafka_offset, msg_value AS purchase,
           CAST(NULL AS STRUCT(v VARCHAR)) AS change
    FROM p
    UNION ALL
    SELECT msg_key, kafka_ts, 0 AS side, kafka_partition, kafka_offset, NULL AS purchase,
           {'v': msg_value} AS change
    FROM profile_changes WHERE msg_key IS NOT NULL
), at_arrival AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, msg_key, purchase,
           (last_value(change IGNORE NULLS) OVER (
               PARTITION BY msg_key ORDER BY kafka_ts, side, kafka_partition, kafka_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).v AS profile
    FROM merged
    QUALIFY side = 1
)
SELECT kafka_partition, kafka_offset, msg_key, 'Purchase=' || purchase || ',UserInfo=[' || profile || ']' AS msg_value
FROM at_arrival WHERE profile IS NOT NULL
