SELECT
    try(decode(record_key)) AS key_text, message AS value_text,
    topic, record_partition, record_offset
FROM records
