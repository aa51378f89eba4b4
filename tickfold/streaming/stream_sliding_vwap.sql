WITH
on_time AS (
    SELECT DISTINCT product_id, trade_id, trade_timestamp, price, size, value
    FROM trades
    WHERE ingested_at <= trade_timestamp + INTERVAL 1 HOUR
),
windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTE, trade_timestamp) - to_minutes(unnest([0, 5, 10]))
            AS window_start
    FROM on_time
)
SELECT
    product_id, window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS trade_count,
    sum(size) AS volume,
    sum(value)::DOUBLE / volume AS vwap
FROM windowed
GROUP BY product_id, window_start
