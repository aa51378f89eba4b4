WITH claims AS (
    SELECT product_id, ingested_at AS snapshot_at, max(volume_24h) AS reported_volume
    FROM products
    WHERE product_id IS NOT NULL AND ingested_at IS NOT NULL AND volume_24h IS NOT NULL
    GROUP BY ALL
)
SELECT
    claims.*,
    coalesce(sum(volume), 0) AS candle_volume,
    candle_volume / nullif(reported_volume, 0) AS coverage
FROM claims
LEFT JOIN (FROM newest_candles WHERE isfinite(volume) AND volume > 0) AS held
    ON held.product_id = claims.product_id
    AND start <= snapshot_at
    AND start > snapshot_at - INTERVAL 24 HOUR
GROUP BY claims.product_id, snapshot_at, reported_volume
