SELECT
    CASE WHEN event_type IN ('ticker', 'candle', 'product') THEN event_type ELSE 'unrouted' END
        AS route,
    time_bucket(INTERVAL 5 MINUTE, record_timestamp) AS window_start,
    count(*) AS messages,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS total_bytes,
    coalesce(max(octet_length(record_value)), 0) AS max_bytes
FROM topic_messages
GROUP BY route, window_start
