SELECT
    product_id, trade_id, trade_timestamp, price,
    sum(size) OVER so_far AS running_volume,
    (sum(value) OVER so_far)::DOUBLE / running_volume AS running_vwap
FROM timed_trades
WINDOW so_far AS (PARTITION BY product_id, trade_day ORDER BY trade_timestamp)
