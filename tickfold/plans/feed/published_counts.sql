WITH yields AS (
    SELECT
        *,
        CASE
            WHEN payload IS NULL THEN 0
            WHEN endpoint IN ('ticker', 'product') THEN 1
            WHEN endpoint = 'candle' THEN len(list_filter(
                json_extract(payload, '$.candles[*]'), lambda c: json_type(c) = 'OBJECT'
            ))
            ELSE 0
        END AS yielded
    FROM responses
)
SELECT
    cycle_id,
    min(fetched_at) AS started_at,
    count(*) AS responses,
    count(*) FILTER (yielded = 0) AS silent_responses,
    sum(if(endpoint = 'ticker', yielded, 0))::BIGINT AS ticker_events,
    sum(if(endpoint = 'product', yielded, 0))::BIGINT AS product_events,
    sum(if(endpoint = 'candle', yielded, 0))::BIGINT AS candle_events,
    sum(yielded)::BIGINT AS total_events
FROM yields
GROUP BY cycle_id
