WITH
quotes AS (
    SELECT product_id, ingested_at, (best_bid + best_ask) / 2 AS mid, best_ask - best_bid AS spread
    FROM trades
    WHERE ingested_at IS NOT NULL AND isfinite(best_ask) AND best_bid > 0 AND best_ask >= best_bid
    QUALIFY row_number() OVER (
        PARTITION BY product_id, ingested_at ORDER BY best_bid DESC, best_ask DESC
    ) = 1
),
spans AS (
    SELECT
        *,
        least(
            lead(ingested_at) OVER (PARTITION BY product_id ORDER BY ingested_at),
            ingested_at + INTERVAL 5 MINUTE
        ) AS ended_at
    FROM quotes
),
parts AS (
    SELECT
        *,
        epoch_us(least(ended_at, time_hour + INTERVAL 1 HOUR))
            - epoch_us(greatest(ingested_at, time_hour)) AS held
    FROM (
        SELECT *, date_trunc('hour', ingested_at) + to_hours(unnest([0, 1])) AS time_hour FROM spans
    )
)
SELECT
    product_id, time_hour,
    sum(held) / 1e6 AS covered_seconds,
    sum(mid * held) / sum(held) AS twap_mid,
    sum(spread * held) / sum(held) AS mean_spread,
    sum(10000 * spread / mid * held) / sum(held) AS mean_spread_bps
FROM parts
WHERE held > 0
GROUP BY ALL
