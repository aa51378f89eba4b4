WITH placed AS (
    SELECT
        *,
        sum(size) OVER (
            PARTITION BY product_id ORDER BY trade_timestamp, length(trade_id), trade_id
        ) - size AS earlier
    FROM timed_trades
)
SELECT
    product_id,
    floor(earlier)::BIGINT // 100 AS bar_number,
    min(trade_timestamp) AS opened_at,
    max(trade_timestamp) AS closed_at,
    first(price ORDER BY earlier) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY earlier) AS close_price,
    sum(size) AS volume,
    count(*) AS trade_count
FROM placed
GROUP BY product_id, bar_number
