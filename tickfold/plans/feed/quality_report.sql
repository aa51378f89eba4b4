WITH
checks AS (
    SELECT unnest([
        {rule_name: 'unique_trade', ok: trade_id IS NOT NULL},
        {rule_name: 'product_not_null', ok: product_id IS NOT NULL},
        {rule_name: 'price_not_null', ok: price IS NOT NULL},
        {rule_name: 'size_value', ok: size > 0},
        {rule_name: 'side_value', ok: side IN ('BUY', 'SELL')}
    ], recursive := true)
    FROM typed_trades
    WHERE source = 'topic'
    UNION ALL
    SELECT unnest([
        {rule_name: 'open_valid', ok: open IS NOT NULL},
        {rule_name: 'close_valid', ok: close IS NOT NULL},
        {rule_name: 'high_valid', ok: high IS NOT NULL},
        {rule_name: 'low_valid', ok: low IS NOT NULL}
    ], recursive := true)
    FROM topic_candles
    UNION ALL
    SELECT unnest([
        {rule_name: 'product_id not null', ok: product_id IS NOT NULL},
        {rule_name: 'price_greater_than_zero', ok: price > 0}
    ], recursive := true)
    FROM topic_products
),
rules (table_name, rule_name, action) AS (
    VALUES
        ('trades', 'unique_trade', 'fail'),
        ('trades', 'product_not_null', 'drop'),
        ('trades', 'price_not_null', 'drop'),
        ('trades', 'size_value', 'drop'),
        ('trades', 'side_value', 'warn'),
        ('candles', 'open_valid', 'warn'),
        ('candles', 'close_valid', 'warn'),
        ('candles', 'high_valid', 'warn'),
        ('candles', 'low_valid', 'warn'),
        ('products', 'product_id not null', 'warn'),
        ('products', 'price_greater_than_zero', 'fail')
)
SELECT
    rules.*,
    count(checks.rule_name) AS checked_rows,
    count(checks.rule_name) FILTER (ok IS NOT TRUE) AS failed_rows
FROM rules
LEFT JOIN checks ON checks.rule_name = rules.rule_name
GROUP BY ALL
