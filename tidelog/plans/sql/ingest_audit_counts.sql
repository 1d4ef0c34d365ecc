-- Audit of the six landed topics.
SELECT 'text_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS records,
       CAST(count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT CASE WHEN msg_key IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT CASE WHEN msg_value IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_values,
       min(kafka_ts) AS min_ts, max(kafka_ts) AS max_ts
FROM text_lines
UNION ALL
SELECT 'keyed_votes' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS records,
       CAST(count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT CASE WHEN msg_key IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT CASE WHEN msg_value IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_values,
       min(kafka_ts) AS min_ts, max(kafka_ts) AS max_ts
FROM keyed_votes
UNION ALL
SELECT 'vote_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS records,
       CAST(count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT CASE WHEN msg_key IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT CASE WHEN msg_value IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_values,
       min(kafka_ts) AS min_ts, max(kafka_ts) AS max_ts
FROM vote_lines
UNION ALL
SELECT 'ledger_tx' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS records,
       CAST(count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT CASE WHEN msg_key IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT CASE WHEN msg_value IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_values,
       min(kafka_ts) AS min_ts, max(kafka_ts) AS max_ts
FROM ledger_tx
UNION ALL
SELECT 'profile_changes' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS records,
       CAST(count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT CASE WHEN msg_key IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT CASE WHEN msg_value IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_values,
       min(kafka_ts) AS min_ts, max(kafka_ts) AS max_ts
FROM profile_changes
UNION ALL
SELECT 'purchase_log' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS records,
       CAST(count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT CASE WHEN msg_key IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT CASE WHEN msg_value IS NULL THEN (kafka_partition, kafka_offset) END) AS BIGINT) AS null_values,
       min(kafka_ts) AS min_ts, max(kafka_ts) AS max_ts
FROM purchase_log
