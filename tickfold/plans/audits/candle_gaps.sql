WITH
covered AS (SELECT DISTINCT product_id, date_trunc('minute', start) AS began FROM newest_candles),
gaps AS (
    SELECT
        product_id,
        began + INTERVAL 1 MINUTE AS gap_start,
        lead(began) OVER (PARTITION BY product_id ORDER BY began) AS gap_end
    FROM covered
    QUALIFY gap_end > gap_start
)
SELECT
    gaps.*,
    date_diff('minute', gap_start, gap_end) AS missing_minutes,
    count(DISTINCT trade_id) AS trades_inside
FROM gaps
LEFT JOIN trades
    ON trades.product_id = gaps.product_id
    AND trade_timestamp >= gap_start
    AND trade_timestamp < gap_end
GROUP BY ALL
