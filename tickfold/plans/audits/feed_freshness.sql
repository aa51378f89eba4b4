WITH
deliveries AS (
    SELECT product_id, ingested_at, 'trades' AS feed FROM trades
    UNION ALL SELECT product_id, ingested_at, 'candles' FROM candles
    UNION ALL SELECT product_id, ingested_at, 'products' FROM products
),
expected AS (
    SELECT product_id, unnest(['trades', 'candles', 'products']) AS feed
    FROM (SELECT DISTINCT product_id FROM deliveries WHERE product_id IS NOT NULL)
),
counted AS (
    SELECT expected.*, count(deliveries.feed) AS row_count, max(ingested_at) AS last_ingested_at
    FROM expected
    LEFT JOIN deliveries USING (product_id, feed)
    GROUP BY ALL
),
aged AS (
    SELECT
        *,
        ((SELECT epoch_us(max(ingested_at)) FROM deliveries) - epoch_us(last_ingested_at))
            // 1000000 AS age_seconds
    FROM counted
)
SELECT
    *,
    CASE
        WHEN row_count = 0 THEN 'absent'
        WHEN age_seconds IS NULL THEN 'untimed'
        WHEN age_seconds > 3600 THEN 'stale'
        ELSE 'fresh'
    END AS status
FROM aged
