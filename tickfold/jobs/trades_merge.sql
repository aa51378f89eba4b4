SELECT
    product_id, trade_id, ingested_at, trade_timestamp, price, size, side,
    count(*) OVER same_trade AS deliveries,
    min(ingested_at) OVER same_trade AS first_ingested_at,
    CASE count(source) OVER same_trade
        WHEN 0 THEN 'history'
        WHEN deliveries THEN 'topic'
        ELSE 'both'
    END AS seen_in
FROM (FROM trades UNION ALL BY NAME FROM topic_trades)
WINDOW same_trade AS (PARTITION BY product_id, trade_id)
QUALIFY row_number() OVER (
    same_trade ORDER BY ingested_at DESC, trade_timestamp DESC, price DESC, size DESC, side DESC
) = 1
