WITH ranges AS (
    SELECT product_id, min(close) AS lowest, max(close) AS highest
    FROM candles
    WHERE isfinite(close) AND close > 0
    GROUP BY product_id
)
SELECT
    product_id,
    if(close > highest, 'up', 'down') AS direction,
    date_trunc('hour', start) AS alert_hour,
    min(start) AS first_start,
    if(close > highest, highest, lowest) AS threshold,
    arg_max(close, if(close > highest, close, -close)) AS extreme_close
FROM topic_candles
JOIN ranges USING (product_id)
WHERE start IS NOT NULL AND isfinite(close) AND close > 0 AND close NOT BETWEEN lowest AND highest
GROUP BY ALL
