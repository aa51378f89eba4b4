SELECT
    product_id, interval_minutes,
    time_bucket(to_minutes(interval_minutes), start) AS bar_start,
    first(open ORDER BY start) AS open_price,
    max(high) AS high_price,
    min(low) AS low_price,
    last(close ORDER BY start) AS close_price,
    sum(volume) AS volume,
    count(*) AS candle_count
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS interval_minutes FROM newest_candles)
GROUP BY 1, 2, 3
