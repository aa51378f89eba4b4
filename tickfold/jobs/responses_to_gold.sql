SELECT
    product_id,
    trade_timestamp::DATE AS trade_day,
    count(*) AS deliveries,
    sum(size) AS total_volume,
    sum(value) FILTER (side = 'BUY') AS buy_trade_value,
    sum(value) FILTER (side = 'SELL') AS sell_trade_value,
    max(ingested_at) AS last_ingested_at
FROM accepted_trades
WHERE source = 'responses'
GROUP BY ALL
