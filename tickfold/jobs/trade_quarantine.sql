SELECT
    record_partition, record_offset, trade_index::INT AS trade_index,
    trade_id, product_id, price, size,
    concat_ws(
        ',',
        CASE WHEN trade_id IS NULL THEN 'unique_trade' END,
        CASE WHEN product_id IS NULL THEN 'product_not_null' END,
        CASE WHEN price IS NULL THEN 'price_not_null' END,
        CASE WHEN size IS NULL OR size <= 0 THEN 'size_value' END
    ) AS failed_rules
FROM typed_trades
WHERE source = 'topic' AND failed_rules <> ''
