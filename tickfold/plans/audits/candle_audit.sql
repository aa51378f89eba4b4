WITH delivered AS (
    SELECT
        product_id, start,
        count(*) AS times,
        count(DISTINCT (open, high, low, close, volume)) AS versions
    FROM candles
    GROUP BY ALL
)
SELECT
    product_id,
    start::DATE AS candle_day,
    count(*) AS candles,
    sum(times)::BIGINT AS deliveries,
    count(*) FILTER (versions > 1) AS revised,
    count(*) FILTER (ingested_at < start + INTERVAL 1 MINUTE) AS unfinished,
    count(*) FILTER (open + high + low + close + volume IS NULL) AS incomplete,
    count(*) FILTER (
        high < low OR open > high OR open < low OR close > high OR close < low
        OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0
    ) AS impossible
FROM newest_candles
JOIN delivered USING (product_id, start)
GROUP BY product_id, candle_day
