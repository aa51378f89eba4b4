WITH days AS (
    SELECT
        product_id,
        start::DATE AS trade_day,
        first(open ORDER BY start) AS open_price,
        last(close ORDER BY start) AS close_price,
        close_price / open_price AS price_ratio
    FROM newest_candles
    WHERE isfinite(open) AND isfinite(close) AND open > 0 AND close > 0
    GROUP BY product_id, trade_day
)
SELECT
    trade_day,
    if(price_ratio > 1, 'gain', 'loss') AS direction,
    row_number() OVER (
        PARTITION BY trade_day, direction
        ORDER BY if(price_ratio > 1, -price_ratio, price_ratio), product_id
    )::INT AS place,
    product_id, open_price, close_price, price_ratio
FROM days
WHERE price_ratio <> 1
QUALIFY place <= 5
