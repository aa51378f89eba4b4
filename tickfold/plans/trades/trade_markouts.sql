WITH
positions AS (
    SELECT *, unnest([60, 300]) AS horizon_seconds FROM timed_trades WHERE side IN ('BUY', 'SELL')
),
marked AS (
    SELECT
        own.product_id, own.trade_id, own.side, own.size, horizon_seconds,
        last(
            if(own.side = 'BUY', mark.price - own.price, own.price - mark.price)
            ORDER BY mark.trade_timestamp, length(mark.trade_id), mark.trade_id
        )::DECIMAL(26, 2) AS gain
    FROM positions AS own
    LEFT JOIN timed_trades AS mark
        ON mark.product_id = own.product_id
        AND mark.trade_timestamp > own.trade_timestamp
        AND mark.trade_timestamp <= own.trade_timestamp + to_seconds(horizon_seconds)
    GROUP BY ALL
)
SELECT
    product_id, side, horizon_seconds,
    count(*) AS trade_count,
    count(gain) AS marked_trades,
    count(*) FILTER (gain > 0) AS gaining_trades,
    sum(size) FILTER (gain IS NOT NULL) AS marked_volume,
    sum(gain * size) AS markout_value
FROM marked
GROUP BY ALL
