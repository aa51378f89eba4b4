SELECT
    record_partition, record_offset, record_timestamp,
    CASE
        WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty'
        WHEN envelope IS NULL THEN 'malformed'
        WHEN event_type IS NULL THEN 'untagged'
        WHEN event_type NOT IN ('ticker', 'candle', 'product') THEN 'unknown_kind'
        WHEN event_type = 'ticker' AND coalesce(json_array_length(payload, '$.trades'), 0) = 0
            THEN 'no_trades'
    END AS reason,
    message
FROM topic_messages
WHERE reason IS NOT NULL
