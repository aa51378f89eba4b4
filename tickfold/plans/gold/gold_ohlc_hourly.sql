SELECT
    date_trunc('hour', start) AS time_hour,
    product_id,
    first(open ORDER BY start, ingested_at DESC, open DESC) AS open_price,
    max(high) AS high_price,
    min(low) AS low_price,
    first(open ORDER BY start DESC, ingested_at DESC, open DESC) AS close_price,
    sum(volume) AS hourly_volume
FROM candles
GROUP BY time_hour, product_id
