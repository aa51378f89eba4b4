SELECT
    product_id,
    date_trunc('minute', trade_timestamp) AS bar_start,
    first(price ORDER BY trade_timestamp, length(trade_id), trade_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY trade_timestamp, length(trade_id), trade_id) AS close_price,
    sum(size) AS volume,
    sum(CASE side WHEN 'BUY' THEN size WHEN 'SELL' THEN -size ELSE 0 END) AS net_volume,
    count(*) AS trade_count
FROM timed_trades
GROUP BY product_id, bar_start
