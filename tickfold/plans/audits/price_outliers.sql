WITH
hourly AS (SELECT *, date_trunc('hour', trade_timestamp) AS time_hour FROM timed_trades),
medians AS (
    SELECT product_id, time_hour, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM hourly
    GROUP BY ALL
    HAVING count(*) >= 5
),
distances AS (
    SELECT *, abs(price::DECIMAL(30, 2) - median_price) AS distance
    FROM hourly
    JOIN medians USING (product_id, time_hour)
),
deviations AS (
    SELECT product_id, time_hour, list_sort(list(distance))[(count(*) + 1) // 2] AS median_deviation
    FROM distances
    GROUP BY ALL
)
SELECT product_id, trade_id, trade_timestamp, price, median_price, median_deviation
FROM distances
JOIN deviations USING (product_id, time_hour)
WHERE distance > 6 * median_deviation AND 50 * distance > abs(median_price) AND distance > 0.01
