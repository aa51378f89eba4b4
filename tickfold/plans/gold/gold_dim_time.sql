SELECT
    trade_id,
    trade_timestamp,
    trade_timestamp::DATE AS date,
    year(trade_timestamp)::INT AS year,
    month(trade_timestamp)::INT AS month,
    day(trade_timestamp)::INT AS day,
    hour(trade_timestamp)::INT AS hour,
    minute(trade_timestamp)::INT AS minute
FROM trades
