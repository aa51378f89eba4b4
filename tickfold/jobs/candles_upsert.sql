WITH winners AS (
    SELECT *
    FROM (FROM candles UNION ALL BY NAME FROM topic_candles)
    WHERE product_id IS NOT NULL AND start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, start
        ORDER BY
            ingested_at DESC, volume DESC, close DESC, open DESC, high DESC, low DESC,
            record_offset NULLS FIRST
    ) = 1
)
SELECT
    product_id, start, winners.open, winners.high, winners.low, winners.close, winners.volume,
    winners.ingested_at,
    CASE
        WHEN history.event_type IS NULL THEN 'inserted'
        WHEN record_offset IS NOT NULL THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action,
    CASE WHEN merge_action = 'updated' THEN history.close END AS previous_close
FROM winners
LEFT JOIN newest_candles AS history USING (product_id, start)
