SELECT
    product_id,
    dayofweek(trade_timestamp)::INT + 1 AS weekday,
    hour(trade_timestamp)::INT AS hour,
    count(*) AS trade_count,
    count(DISTINCT trade_day) AS active_days,
    sum(size) AS volume,
    volume::DOUBLE / sum(sum(size)) OVER (PARTITION BY product_id) AS volume_share
FROM timed_trades
GROUP BY 1, 2, 3
