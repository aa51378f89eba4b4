WITH
rates AS (
    SELECT product_id AS pair, ingested_at AS known_at, max(price) AS usd
    FROM products
    GROUP BY ALL
),
priced AS (
    SELECT
        *,
        CASE
            WHEN product_id LIKE '%-USD' THEN 1
            WHEN product_id LIKE '%-%' AND known_at >= trade_timestamp - INTERVAL 24 HOUR THEN usd
        END AS rate
    FROM timed_trades
    ASOF LEFT JOIN rates
        ON pair = split_part(product_id, '-', -1) || '-USD' AND trade_timestamp >= known_at
)
SELECT
    product_id, trade_day,
    count(*) AS trade_count,
    count(*) FILTER (rate IS NULL) AS unpriced_trades,
    sum(value) AS quote_value,
    sum(value * rate) AS usd_value
FROM priced
GROUP BY ALL
