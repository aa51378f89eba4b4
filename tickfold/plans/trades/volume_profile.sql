WITH
ranged AS (
    SELECT *, min(price) OVER daily AS day_low, max(price) OVER daily AS day_high
    FROM timed_trades
    WINDOW daily AS (PARTITION BY product_id, trade_day)
),
bands AS (
    SELECT
        product_id, trade_day,
        CASE WHEN day_low = day_high THEN 0 ELSE least(
            19,
            (2000 * (price::DECIMAL(30, 2) - day_low))::HUGEINT
                // (100 * (day_high::DECIMAL(30, 2) - day_low))::HUGEINT
        ) END::INT AS price_band,
        day_low, day_high,
        count(*) AS trade_count,
        sum(size) AS volume
    FROM ranged
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY product_id, trade_day ORDER BY volume DESC, price_band) = 1
        AS is_peak
FROM bands
