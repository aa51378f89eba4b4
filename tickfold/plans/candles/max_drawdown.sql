WITH troughs AS (
    SELECT *
    FROM (SELECT *, max(close) OVER (PARTITION BY product_id ORDER BY start) AS peak FROM closes)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY close / peak, start) = 1
)
SELECT
    product_id,
    min(closes.start) FILTER (closes.close = peak) AS peak_at,
    troughs.start AS trough_at,
    min(closes.start) FILTER (
        troughs.close < peak AND closes.start > troughs.start AND closes.close >= peak
    ) AS recovered_at,
    peak AS peak_price,
    troughs.close AS trough_price,
    1 - troughs.close / peak AS drawdown
FROM troughs
JOIN closes USING (product_id)
GROUP BY ALL
