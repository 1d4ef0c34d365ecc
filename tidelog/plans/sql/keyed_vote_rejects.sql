-- Keyed votes the count drops, with the first reason that applies.
SELECT DISTINCT kafka_partition, kafka_offset, msg_key, msg_value,
       CASE WHEN msg_key IS NULL THEN 'null_key'
            WHEN msg_value IS NULL THEN 'null_value'
            ELSE 'colour_not_allowed' END AS reason
FROM keyed_votes
WHERE msg_key IS NULL OR msg_value IS NULL OR lower(msg_value) NOT IN ('red', 'green', 'blue')
