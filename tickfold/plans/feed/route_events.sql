SELECT
    record_partition, record_offset,
    CASE WHEN event_type IN ('ticker', 'candle', 'product') THEN event_type ELSE 'unrouted' END
        AS route
FROM topic_messages
