WITH marked AS (
    SELECT
        *,
        count(payload) OVER in_order AS successes,
        lead(fetched_at) OVER in_order AS next_at
    FROM responses
    WINDOW in_order AS (PARTITION BY product_id, endpoint ORDER BY fetched_at, response_id)
)
SELECT
    product_id, endpoint,
    first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
    min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at,
    last(next_at ORDER BY fetched_at, response_id) AS recovered_at,
    count(*) AS failures,
    count(*) FILTER (status_code IS NULL) AS timeouts,
    count(*) FILTER (status_code = 429) AS rate_limited
FROM marked
WHERE payload IS NULL
GROUP BY product_id, endpoint, successes
