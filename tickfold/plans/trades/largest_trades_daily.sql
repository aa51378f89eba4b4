SELECT
    product_id, trade_day,
    row_number() OVER (daily ORDER BY size DESC, trade_timestamp, trade_id)::INT AS place,
    trade_id, trade_timestamp, side, price, size,
    size::DOUBLE / sum(size) OVER daily AS volume_share
FROM timed_trades
WINDOW daily AS (PARTITION BY product_id, trade_day)
QUALIFY place <= 10
