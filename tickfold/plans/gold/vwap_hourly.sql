SELECT
    product_id,
    date_trunc('hour', trade_timestamp) AS time_hour,
    count(*) AS trade_count,
    sum(size) AS total_volume,
    sum(value) AS trade_value,
    trade_value::DOUBLE / total_volume AS vwap
FROM trades
WHERE trade_timestamp IS NOT NULL
GROUP BY product_id, time_hour
