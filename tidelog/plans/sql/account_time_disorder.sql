-- Accounts whose last-arrived time is unreadable or earlier than their latest stated time.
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
, instants AS (
    SELECT *,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                THEN TRY_CAST(substr(time, 1, 19) AS TIMESTAMP)
                     + to_microseconds(CAST(substr(rpad(regexp_extract(time, '\.(\d{1,9})Z$', 1), 9, '0'), 1, 6) AS BIGINT))
           END AS ts,
           CAST(substr(rpad(regexp_extract(time, '\.(\d{1,9})Z$', 1), 9, '0'), 7, 3) AS INTEGER) AS nanos
    FROM accepted
), latest AS (
    SELECT account, ts AS max_ts, nanos AS max_nanos FROM instants WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY ts DESC, nanos DESC) = 1
), last_arrived AS (
    SELECT account, time AS last_time, ts AS last_ts, nanos AS last_nanos FROM instants
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT a.account AS name, a.last_time, l.max_ts AS max_time
FROM last_arrived a JOIN latest l ON a.account = l.account
WHERE a.last_ts IS NULL OR a.last_ts < l.max_ts OR (a.last_ts = l.max_ts AND a.last_nanos < l.max_nanos)
