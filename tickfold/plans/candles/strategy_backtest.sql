WITH
positions AS (
    SELECT
        *,
        row_number() OVER series >= slow_span
        AND avg(close) OVER (series ROWS fast_span - 1 PRECEDING)
            > 1.000000001 * avg(close) OVER (series ROWS slow_span - 1 PRECEDING) AS holds
    FROM closes, (VALUES (5), (10)) AS f (fast_span), (VALUES (20), (50), (200)) AS s (slow_span)
    WINDOW series AS (PARTITION BY product_id, fast_span, slow_span ORDER BY start)
),
steps AS (
    SELECT
        *,
        holds != lag(holds) OVER series AS is_order,
        if(lag(holds) OVER series, close / lag(close) OVER series, 1) AS gain
    FROM positions
    WINDOW series AS (PARTITION BY product_id, fast_span, slow_span ORDER BY start)
),
equities AS (
    SELECT *, product(gain * if(is_order, 0.999, 1)) OVER series AS equity
    FROM steps
    WINDOW series AS (PARTITION BY product_id, fast_span, slow_span ORDER BY start)
),
falls AS (
    SELECT *, equity / max(equity) OVER series AS to_peak
    FROM equities
    WINDOW series AS (PARTITION BY product_id, fast_span, slow_span ORDER BY start)
),
results AS (
    SELECT
        product_id, fast_span, slow_span,
        count(*) FILTER (is_order) AS orders,
        coalesce(arg_max(equity, start) FILTER (start < TIMESTAMP '2026-01-03'), 1) AS train_equity,
        arg_max(equity, start) / train_equity AS test_growth,
        min(to_peak) AS worst_ratio
    FROM falls
    GROUP BY product_id, fast_span, slow_span
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY product_id ORDER BY round(train_equity, 9) DESC, fast_span, slow_span
    ) = 1 AS is_chosen
FROM results
