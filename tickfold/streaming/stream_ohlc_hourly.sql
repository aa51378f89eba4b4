SELECT
    date_trunc('hour', start) AS time_hour,
    product_id,
    first(open ORDER BY start) AS open_price,
    max(high) AS high_price,
    min(low) AS low_price,
    last(close ORDER BY start) AS close_price,
    sum(volume) AS hourly_volume,
    count(*) AS candle_count
FROM newest_candles
GROUP BY time_hour, product_id
