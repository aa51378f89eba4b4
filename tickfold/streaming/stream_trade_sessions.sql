WITH
paused AS (
    SELECT
        *,
        trade_timestamp - lag(trade_timestamp) OVER (
            PARTITION BY product_id ORDER BY trade_timestamp
        ) AS pause
    FROM (SELECT DISTINCT product_id, trade_id, trade_timestamp, price, size FROM trades)
    WHERE trade_timestamp IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 5 MINUTE) OVER (
            PARTITION BY product_id ORDER BY trade_timestamp
        ) AS number
    FROM paused
)
SELECT
    product_id,
    min(trade_timestamp) AS session_start,
    max(trade_timestamp) AS session_end,
    count(*) AS trade_count,
    sum(size) AS volume,
    min(price) AS low_price,
    max(price) AS high_price
FROM numbered
GROUP BY product_id, number
