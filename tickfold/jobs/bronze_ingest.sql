SELECT
    record_key, record_value, topic, record_partition, record_offset, record_timestamp,
    timestamp_type, message AS trades
FROM records
