-- Per user: purchases, hits at arrival, hits against the final table.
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
), live AS (
    SELECT msg_key, msg_value FROM (
        SELECT * FROM profile_changes WHERE msg_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1)
    WHERE msg_value IS NOT NULL
)
SELECT a.msg_key AS "user", CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(a.profile) AS BIGINT) AS hits_asof,
       CAST(CASE WHEN max(l.msg_key) IS NOT NULL THEN count(*) ELSE 0 END AS BIGINT) AS hits_final
FROM at_arrival a LEFT JOIN live l ON a.msg_key = l.msg_key
GROUP BY a.msg_key
