-- The landed ledger with re-delivered copies removed.
SELECT DISTINCT msg_key, msg_value, topic, kafka_partition, kafka_offset, kafka_ts, kafka_ts_type FROM ledger_tx
