-- Delimited votes that are not counted, with the first reason that applies.
SELECT DISTINCT kafka_partition, kafka_offset, msg_value,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN NOT regexp_full_match(msg_value, '[A-Za-z0-9_]+,[A-Za-z0-9_]+') THEN 'bad_format'
            ELSE 'colour_not_allowed' END AS reason
FROM vote_lines
WHERE msg_value IS NULL
   OR NOT regexp_full_match(msg_value, '[A-Za-z0-9_]+,[A-Za-z0-9_]+')
   OR split_part(msg_value, ',', 2) NOT IN ('red', 'green', 'blue')
