WITH
captured AS (
    SELECT
        product_id,
        date_trunc('minute', trade_timestamp) AS minute_start,
        count(*) AS counted,
        sum(size) AS traded
    FROM timed_trades
    GROUP BY ALL
),
reported AS (
    SELECT
        product_id,
        date_trunc('minute', start) AS minute_start,
        count(*) AS versions,
        first(volume ORDER BY ingested_at DESC, volume DESC) AS candle_volume
    FROM candles
    WHERE product_id IS NOT NULL AND start IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_id, minute_start,
    coalesce(counted, 0) AS trade_count,
    coalesce(traded, 0) AS trade_volume,
    candle_volume,
    CASE
        WHEN versions IS NULL THEN 'no_candle'
        WHEN counted IS NULL THEN 'no_trades'
        WHEN (isfinite(candle_volume) AND candle_volume > 0) IS NOT TRUE THEN 'unusable'
        WHEN traded < 0.999999 * candle_volume THEN 'short'
        WHEN traded > 1.000001 * candle_volume THEN 'excess'
        ELSE 'match'
    END AS status
FROM captured
FULL JOIN reported USING (product_id, minute_start)
