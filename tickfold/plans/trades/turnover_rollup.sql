WITH currencies AS (
    SELECT product_id, base_currency_id, quote_currency_id
    FROM products
    WHERE base_currency_id IS NOT NULL AND quote_currency_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY ingested_at DESC, price DESC, base_currency_id DESC, quote_currency_id DESC
    ) = 1
)
SELECT
    ['base_day', 'base', 'day', 'quote'][grouping(base_currency_id, trade_day) + 1] AS level,
    quote_currency_id, base_currency_id, trade_day,
    count(*) AS trade_count,
    count(DISTINCT product_id) AS product_count,
    sum(value) AS trade_value
FROM timed_trades
JOIN currencies USING (product_id)
GROUP BY quote_currency_id, CUBE (base_currency_id, trade_day)
