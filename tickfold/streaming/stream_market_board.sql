WITH
ranked AS (
    SELECT
        envelope_product AS product_id, event_type, ingested_at,
        TRY_CAST(payload ->> 'best_bid' AS DOUBLE) AS bid,
        TRY_CAST(payload ->> 'best_ask' AS DOUBLE) AS ask,
        TRY_CAST(payload ->> 'price' AS DOUBLE) AS price,
        row_number() OVER (ORDER BY ingested_at, record_partition, record_offset) AS arrival
    FROM topic_messages
    WHERE event_type IN ('ticker', 'candle', 'product')
        AND envelope_product IS NOT NULL
        AND ingested_at IS NOT NULL
),
quotes AS (
    SELECT DISTINCT ON (product_id)
        product_id, ingested_at AS quoted_at, bid AS best_bid, ask AS best_ask
    FROM ranked
    WHERE event_type = 'ticker' AND bid IS NOT NULL AND ask IS NOT NULL
    ORDER BY arrival DESC
),
snapshots AS (
    SELECT DISTINCT ON (product_id) product_id, ingested_at AS snapshot_at, price AS snapshot_price
    FROM ranked
    WHERE event_type = 'product' AND price > 0
    ORDER BY arrival DESC
),
last_candles AS (
    SELECT DISTINCT ON (product_id) product_id, start AS candle_start, close AS candle_close
    FROM topic_candles
    WHERE ingested_at IS NOT NULL AND start IS NOT NULL AND close IS NOT NULL
    ORDER BY start DESC, ingested_at DESC, record_partition DESC, record_offset DESC
)
SELECT *
FROM (SELECT DISTINCT product_id FROM ranked)
LEFT JOIN quotes USING (product_id)
LEFT JOIN snapshots USING (product_id)
LEFT JOIN last_candles USING (product_id)
