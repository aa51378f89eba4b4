WITH
trading AS (
    SELECT
        product_id,
        trade_timestamp::DATE AS report_day,
        sum(size) AS total_volume,
        (sum(size) FILTER (side = 'BUY'))::DOUBLE / total_volume AS buy_percentage,
        (sum(size) FILTER (side = 'SELL'))::DOUBLE / total_volume AS sell_percentage
    FROM trades
    GROUP BY product_id, report_day
),
prices AS (
    SELECT
        product_id,
        start::DATE AS report_day,
        count(DISTINCT hour(start)) AS bar_count,
        first(open ORDER BY start, ingested_at DESC, open DESC) AS open_price,
        max(high) AS high_price,
        min(low) AS low_price,
        first(open ORDER BY start DESC, ingested_at DESC, open DESC) AS close_price,
        sum(volume) AS candle_volume
    FROM candles
    GROUP BY product_id, report_day
)
SELECT
    product_id, report_day, base_name, quote_currency_id, status,
    total_volume, buy_percentage, sell_percentage, coalesce(bar_count, 0) AS bar_count,
    open_price, high_price, low_price, close_price, candle_volume
FROM trading
FULL JOIN prices USING (product_id, report_day)
LEFT JOIN newest_snapshots USING (product_id)
WHERE product_id IS NOT NULL AND report_day IS NOT NULL
