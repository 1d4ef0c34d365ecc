-- Count, balance and last-arrived time per account.
WITH r AS (
    SELECT DISTINCT msg_key, msg_value, kafka_partition, kafka_offset, kafka_ts FROM ledger_tx
), j AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN CAST(msg_value AS JSON) END AS js FROM r
), parsed AS (
    SELECT *, json_extract(js, '$.amount') AS a, json_extract(js, '$.time') AS t,
           CASE WHEN msg_key IS NULL THEN 'null_key'
                WHEN msg_value IS NULL THEN 'null_value'
                WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'not_json_object'
                WHEN json_extract(js, '$.amount') IS NULL THEN 'missing_amount'
                WHEN json_extract(js, '$.time') IS NULL THEN 'missing_time' END AS reason
    FROM j
), accepted AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, msg_key AS account,
           CASE json_type(a)
               WHEN 'BIGINT' THEN CAST(a AS BIGINT)
               WHEN 'UBIGINT' THEN CAST(a AS BIGINT)
               WHEN 'DOUBLE' THEN CAST(trunc(CAST(a AS DOUBLE)) AS BIGINT)
               WHEN 'VARCHAR' THEN coalesce(CAST(trunc(TRY_CAST(trim(json_extract_string(a, '$')) AS DECIMAL(38, 9))) AS BIGINT), 0)
               WHEN 'BOOLEAN' THEN CASE WHEN CAST(a AS BOOLEAN) THEN 1 ELSE 0 END
               ELSE 0 END AS amount,
           CASE json_type(t)
               WHEN 'NULL' THEN 'null'
               WHEN 'VARCHAR' THEN json_extract_string(t, '$')
               WHEN 'ARRAY' THEN ''
               WHEN 'OBJECT' THEN ''
               ELSE CAST(t AS VARCHAR) END AS time
    FROM parsed WHERE reason IS NULL
)
SELECT account AS name, CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       first(time ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS lastTransactionTime
FROM accepted GROUP BY account
