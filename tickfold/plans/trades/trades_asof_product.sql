WITH snapshots AS (
    SELECT product_id, ingested_at, price, status
    FROM products
    QUALIFY row_number() OVER (
        PARTITION BY product_id, ingested_at ORDER BY price DESC, status DESC
    ) = 1
)
SELECT
    trade.product_id, trade_id, trade_timestamp, trade.price,
    snapshots.ingested_at AS snapshot_at,
    snapshots.price AS snapshot_price,
    status,
    status <> 'online' AS while_not_online
FROM unique_trades AS trade
ASOF LEFT JOIN snapshots
    ON snapshots.product_id = trade.product_id AND trade_timestamp >= snapshots.ingested_at
