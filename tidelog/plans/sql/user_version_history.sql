-- Per user: changes, deletes, first and last change, liveness now.
WITH r AS (SELECT DISTINCT * FROM profile_changes WHERE msg_key IS NOT NULL)
SELECT msg_key AS "user",
       CAST(count(*) AS BIGINT) AS changes,
       CAST(count(*) FILTER (WHERE msg_value IS NULL) AS BIGINT) AS deletes,
       min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts,
       first(msg_value IS NOT NULL ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS live
FROM r GROUP BY msg_key
