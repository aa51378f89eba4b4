WITH stored (table_name, product_id, control) AS (
    SELECT 'bronze_ingest', NULL, octet_length(record_value)::DOUBLE FROM records
    UNION ALL SELECT 'silver_trades', product_id, size FROM topic_trades
    UNION ALL SELECT 'silver_candles', product_id, volume FROM topic_candles
    UNION ALL SELECT 'silver_products', product_id, price FROM topic_products
    UNION ALL
    SELECT 'gold_trade_summary', product_id, sum(value) FILTER (side = 'BUY')
    FROM topic_trades
    GROUP BY product_id, trade_timestamp::DATE
    UNION ALL
    SELECT
        'gold_ohlc_hourly', product_id, first(open ORDER BY start DESC, ingested_at DESC, open DESC)
    FROM topic_candles
    GROUP BY product_id, date_trunc('hour', start)
    UNION ALL
    SELECT 'gold_market_summary', product_id, max(best_ask)
    FROM topic_trades
    WHERE product_id IN (SELECT product_id FROM topic_products)
    GROUP BY product_id
    UNION ALL SELECT 'gold_dim_time', NULL, minute(trade_timestamp) FROM topic_trades
)
SELECT table_name, product_id, count(*) AS row_count, sum(control) AS control_total
FROM stored
GROUP BY ALL
