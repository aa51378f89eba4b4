WITH pairs AS (
    SELECT
        product_id,
        log_return AS y,
        avg(log_return) OVER (
            PARTITION BY start
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS x
    FROM minute_returns
)
SELECT
    product_id,
    count(*) AS observations,
    regr_intercept(y, x) AS alpha,
    regr_slope(y, x) AS beta,
    CASE WHEN stddev_pop(y) > 1e-9 THEN regr_r2(y, x) END AS r_squared
FROM pairs
WHERE x IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 5 AND stddev_pop(x) > 1e-9
