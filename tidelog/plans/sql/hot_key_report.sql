-- Keys holding at least 0.1% of a topic's distinct records, ranked per topic.
WITH per_key AS (
    SELECT 'text_lines' AS table_name, msg_key AS key, count(*) AS records
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_key FROM text_lines) GROUP BY msg_key
    UNION ALL
    SELECT 'keyed_votes' AS table_name, msg_key AS key, count(*) AS records
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_key FROM keyed_votes) GROUP BY msg_key
    UNION ALL
    SELECT 'vote_lines' AS table_name, msg_key AS key, count(*) AS records
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_key FROM vote_lines) GROUP BY msg_key
    UNION ALL
    SELECT 'ledger_tx' AS table_name, msg_key AS key, count(*) AS records
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_key FROM ledger_tx) GROUP BY msg_key
    UNION ALL
    SELECT 'profile_changes' AS table_name, msg_key AS key, count(*) AS records
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_key FROM profile_changes) GROUP BY msg_key
    UNION ALL
    SELECT 'purchase_log' AS table_name, msg_key AS key, count(*) AS records
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_key FROM purchase_log) GROUP BY msg_key
), totals AS (
    SELECT table_name, sum(records) AS total FROM per_key GROUP BY table_name
)
SELECT p.table_name, p.key, CAST(p.records AS BIGINT) AS records,
       CAST(p.records AS DOUBLE) / CAST(t.total AS DOUBLE) AS share,
       CAST(row_number() OVER (PARTITION BY p.table_name ORDER BY p.records DESC, p.key ASC NULLS FIRST) AS INTEGER) AS rank
FROM per_key p JOIN totals t ON p.table_name = t.table_name
WHERE CAST(p.records AS DOUBLE) / CAST(t.total AS DOUBLE) >= 0.001
