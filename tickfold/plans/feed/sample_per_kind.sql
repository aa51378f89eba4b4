SELECT
    event_type, record_partition, record_offset, message,
    count(*) OVER (PARTITION BY event_type) AS messages
FROM topic_messages
WHERE json_type(envelope, '$.event_type') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY event_type ORDER BY record_partition, record_offset) = 1
