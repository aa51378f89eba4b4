WITH
reported AS (
    SELECT
        product_id, date_trunc('minute', start) AS start, open, high, low, close, volume,
        CASE
            WHEN ingested_at < start + INTERVAL 1 MINUTE THEN 'unfinished'
            WHEN open + high + low + close + volume IS NULL THEN 'incomplete'
            WHEN low <= 0 OR volume < 0 OR NOT isfinite(high) OR NOT isfinite(volume)
                OR open NOT BETWEEN low AND high
                OR close NOT BETWEEN low AND high THEN 'impossible'
        END AS fault
    FROM newest_candles AS newest
    QUALIFY row_number() OVER (
        PARTITION BY product_id, date_trunc('minute', newest.start)
        ORDER BY fault IS NOT NULL, newest.start
    ) = 1
),
bars AS (
    SELECT
        product_id,
        date_trunc('minute', trade_timestamp) AS start,
        first(price ORDER BY trade_timestamp, length(trade_id), trade_id)::DOUBLE AS open,
        max(price)::DOUBLE AS high,
        min(price)::DOUBLE AS low,
        last(price ORDER BY trade_timestamp, length(trade_id), trade_id)::DOUBLE AS close,
        sum(size)::DOUBLE AS volume
    FROM timed_trades
    GROUP BY ALL
),
minutes AS (
    SELECT * FROM reported
    UNION ALL BY NAME
    SELECT product_id, start, 'missing' AS fault
    FROM bars ANTI JOIN reported USING (product_id, start)
),
mended AS (
    SELECT bars.*, 'trades' AS origin, fault
    FROM bars
    JOIN minutes USING (product_id, start)
    WHERE fault IS NOT NULL AND bars.low > 0
)
SELECT * FROM mended
UNION ALL BY NAME
SELECT *, if(fault IS NULL, 'exchange', 'unrepaired') AS origin
FROM minutes ANTI JOIN mended USING (product_id, start)
