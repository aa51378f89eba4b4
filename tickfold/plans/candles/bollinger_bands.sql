SELECT
    product_id, start, close,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS moving_average,
    moving_average + 2 * stddev_pop(close) OVER recent AS upper_band,
    moving_average - 2 * stddev_pop(close) OVER recent AS lower_band
FROM closes
WINDOW recent AS (PARTITION BY product_id ORDER BY start ROWS 19 PRECEDING)
