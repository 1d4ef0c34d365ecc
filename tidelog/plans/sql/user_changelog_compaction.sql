-- The last record per key with all columns, delete markers kept.
SELECT msg_key, msg_value, topic, kafka_partition, kafka_offset, kafka_ts, kafka_ts_type
FROM profile_changes WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
