WITH
traded AS (
    SELECT
        product_id,
        date_trunc('hour', start) AS traded_hour,
        last(close ORDER BY start) AS close_price,
        count(*) AS counted
    FROM closes
    GROUP BY ALL
),
hours AS (
    SELECT
        product_id,
        unnest(generate_series(min(traded_hour), max(traded_hour), INTERVAL 1 HOUR)) AS time_hour
    FROM traded
    GROUP BY product_id
)
SELECT
    hours.product_id, time_hour, close_price,
    if(time_hour = traded_hour, counted, 0) AS candle_count,
    date_diff('hour', traded_hour, time_hour)::INT AS stale_hours
FROM hours
ASOF JOIN traded ON traded.product_id = hours.product_id AND time_hour >= traded_hour
WHERE stale_hours <= 168
