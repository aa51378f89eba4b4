SELECT DISTINCT
    trades.product_id, trade_id, trade_timestamp, price, start AS candle_start, low, high,
    price::DOUBLE < low - 0.01 OR price::DOUBLE > high + 0.01 AS out_of_range
FROM trades
JOIN candles
    ON candles.product_id = trades.product_id
    AND trade_timestamp >= start
    AND trade_timestamp < start + INTERVAL 1 MINUTE
WHERE trades.ingested_at <= trade_timestamp + INTERVAL 1 HOUR
    AND candles.ingested_at BETWEEN start + INTERVAL 1 MINUTE AND start + INTERVAL 1 HOUR
    AND low IS NOT NULL
    AND high IS NOT NULL
