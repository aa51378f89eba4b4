WITH pairs AS (
    SELECT
        own.product_id,
        peer.product_id AS peer_id,
        count(*) AS shared_returns,
        corr(own.log_return, peer.log_return) AS correlation
    FROM minute_returns AS own
    JOIN minute_returns AS peer ON peer.start = own.start AND peer.product_id <> own.product_id
    GROUP BY ALL
    HAVING count(*) >= 5
        AND stddev_pop(own.log_return) > 1e-9
        AND stddev_pop(peer.log_return) > 1e-9
)
SELECT
    product_id, peer_id,
    row_number() OVER (PARTITION BY product_id ORDER BY round(correlation, 6) DESC, peer_id)::INT
        AS place,
    shared_returns, correlation
FROM pairs
QUALIFY place <= 5
