SELECT
    event_type,
    date_trunc('hour', record_timestamp) AS time_hour,
    count(*) AS messages,
    count(*) - count(delay) AS untimed,
    count(*) FILTER (delay < 0) AS negative_lags,
    count(*) FILTER (delay >= 1000000) AS slow_lags,
    list(delay ORDER BY delay)[(50 * count(delay) + 99) // 100] AS p50_us,
    list(delay ORDER BY delay)[(99 * count(delay) + 99) // 100] AS p99_us,
    max(delay) AS max_us
FROM (SELECT *, epoch_us(record_timestamp) - epoch_us(ingested_at) AS delay FROM topic_messages)
WHERE event_type IN ('ticker', 'candle', 'product')
GROUP BY event_type, time_hour
