WITH delivered AS (
    SELECT
        product_id, trade_id,
        count(*) AS times,
        sum(size) AS sizes,
        count(DISTINCT (trade_timestamp, price, size, side)) AS versions
    FROM trades
    GROUP BY ALL
)
SELECT
    product_id, trade_day,
    count(*) AS trade_count,
    sum(times)::BIGINT AS deliveries,
    count(*) FILTER (versions > 1) AS conflicting_trades,
    sum(size) AS true_volume,
    sum(sizes) AS delivered_volume,
    delivered_volume::DOUBLE / true_volume AS inflation
FROM unique_trades
JOIN delivered USING (product_id, trade_id)
GROUP BY product_id, trade_day
