SELECT
    product_id, trade_day,
    count(*) FILTER (side = 'BUY') AS buy_trades_count,
    count(*) FILTER (side = 'SELL') AS sell_trades_count,
    sum(size) AS total_volume,
    sum(size) FILTER (side = 'BUY') AS buy_volume,
    sum(size) FILTER (side = 'SELL') AS sell_volume,
    sum(value) FILTER (side = 'BUY') AS buy_trade_value,
    sum(value) FILTER (side = 'SELL') AS sell_trade_value,
    buy_volume::DOUBLE / total_volume AS buy_percentage,
    sell_volume::DOUBLE / total_volume AS sell_percentage,
    sum(count(source)) OVER (PARTITION BY trade_day) > 0 AS refreshed
FROM (
    SELECT *, trade_timestamp::DATE AS trade_day
    FROM (FROM trades UNION ALL BY NAME FROM topic_trades)
)
GROUP BY product_id, trade_day
