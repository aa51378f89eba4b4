SELECT
    product_id,
    window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS trade_count,
    count(*) FILTER (side = 'BUY') AS buy_trades_count,
    count(*) FILTER (side = 'SELL') AS sell_trades_count,
    sum(size) AS total_volume,
    sum(size) FILTER (side = 'BUY') AS buy_volume,
    sum(size) FILTER (side = 'SELL') AS sell_volume,
    sum(value) FILTER (side = 'BUY') AS buy_trade_value,
    sum(value) FILTER (side = 'SELL') AS sell_trade_value,
    buy_volume::DOUBLE / total_volume AS buy_percentage,
    sell_volume::DOUBLE / total_volume AS sell_percentage,
    sum(value)::DOUBLE / total_volume AS vwap
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, trade_timestamp) AS window_start FROM trades)
WHERE trade_timestamp IS NOT NULL
GROUP BY product_id, window_start
