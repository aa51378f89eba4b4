SELECT
    * EXCLUDE (first_open),
    CASE WHEN isfinite(close) AND isfinite(first_open) AND close > 0 AND first_open > 0
        THEN close / first_open END AS price_ratio_24h
FROM (
    SELECT
        product_id, start, close,
        count(*) OVER past_day AS candles_24h,
        max(high) OVER past_day AS high_24h,
        min(low) OVER past_day AS low_24h,
        sum(volume) OVER past_day AS volume_24h,
        first_value(open) OVER past_day AS first_open
    FROM newest_candles
    WINDOW past_day AS (
        PARTITION BY product_id ORDER BY epoch_us(start)
        RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
    )
)
