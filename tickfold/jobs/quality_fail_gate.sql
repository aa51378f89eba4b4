WITH
items (file_path, kind) AS (
    SELECT file_path, 'file' FROM capture_files
    UNION ALL SELECT file_path, 'null id' FROM typed_trades WHERE trade_id IS NULL
    UNION ALL SELECT file_path, 'trade' FROM accepted_trades
    UNION ALL SELECT file_path, event_type FROM messages WHERE event_type IN ('candle', 'product')
    UNION ALL
    SELECT file_path, 'bad price'
    FROM messages
    WHERE event_type = 'product' AND (TRY_CAST(payload ->> 'price' AS DOUBLE) > 0) IS NOT TRUE
),
flagged AS (
    SELECT *, NOT bool_or(kind IN ('null id', 'bad price')) OVER (PARTITION BY file_path) AS loads
    FROM items
    WHERE file_path IS NOT NULL
)
SELECT
    file_path,
    if(loads, 'loaded', 'rejected') AS status,
    count(*) FILTER (kind = 'null id') AS null_trade_ids,
    count(*) FILTER (kind = 'bad price') AS bad_product_prices,
    count(*) FILTER (loads AND kind = 'trade') AS trade_rows,
    count(*) FILTER (loads AND kind = 'candle') AS candle_rows,
    count(*) FILTER (loads AND kind = 'product') AS product_rows
FROM flagged
GROUP BY ALL
