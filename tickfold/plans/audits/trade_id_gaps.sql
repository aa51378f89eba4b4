WITH ids AS (
    SELECT
        product_id,
        TRY_CAST(trade_id AS BIGINT) AS id,
        min(trade_timestamp) AS earliest,
        max(trade_timestamp) AS latest
    FROM trades
    WHERE regexp_full_match(trade_id, '[0-9]{1,18}')
    GROUP BY ALL
)
SELECT
    product_id,
    lag(id) OVER rising + 1 AS first_missing_id,
    id - 1 AS last_missing_id,
    id - first_missing_id AS missing_count,
    lag(latest) OVER rising AS after_trade_at,
    earliest AS before_trade_at
FROM ids
WINDOW rising AS (PARTITION BY product_id ORDER BY id)
QUALIFY missing_count > 0
