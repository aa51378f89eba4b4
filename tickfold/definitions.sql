-- Terms that the SQL specifications share. All times are UTC clock times.
WITH RECURSIVE
trades AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(trade_timestamp)) AS trade_timestamp,
        make_timestamp(epoch_us(ingested_at)) AS ingested_at
    ), price::DECIMAL(26, 2) * size AS value
    FROM trade_history
),
candles AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(start)) AS start,
        make_timestamp(epoch_us(ingested_at)) AS ingested_at
    )
    FROM candle_history
),
products AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(new_at)) AS new_at,
        make_timestamp(epoch_us(ingested_at)) AS ingested_at
    )
    FROM product_history
),

unique_trades AS (
    SELECT *, trade_timestamp::DATE AS trade_day
    FROM trades
    QUALIFY row_number() OVER (
        PARTITION BY product_id, trade_id
        ORDER BY ingested_at DESC, trade_timestamp DESC, price DESC, size DESC, side DESC
    ) = 1
),
timed_trades AS (SELECT * FROM unique_trades WHERE trade_timestamp IS NOT NULL),

newest_candles AS (
    SELECT *
    FROM candles
    WHERE product_id IS NOT NULL AND start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, start
        ORDER BY ingested_at DESC, volume DESC, close DESC, open DESC, high DESC, low DESC
    ) = 1
),
closes AS (
    SELECT product_id, start, close FROM newest_candles WHERE isfinite(close) AND close > 0
),
minute_returns AS (
    SELECT later.product_id, later.start, ln(later.close / earlier.close) AS log_return
    FROM closes AS later
    JOIN closes AS earlier
        ON earlier.product_id = later.product_id
        AND earlier.start = later.start - INTERVAL 1 MINUTE
),

newest_snapshots AS (
    SELECT
        product_id, event_type, ingested_at AS updated_at, approximate_quote_24h_volume,
        base_currency_id, base_increment, base_max_size, base_min_size, base_name, "new", new_at,
        post_only, price, price_increment, price_percentage_change_24h, product_type, product_venue,
        quote_currency_id, quote_display_symbol, quote_increment, quote_max_size, quote_min_size,
        quote_name, status, volume_24h, volume_percentage_change_24h, watched
    FROM products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY
            ingested_at DESC, price DESC, event_type DESC, approximate_quote_24h_volume DESC,
            base_currency_id DESC, base_increment DESC, base_max_size DESC, base_min_size DESC,
            base_name DESC, "new" DESC, new_at DESC, post_only DESC, price_increment DESC,
            price_percentage_change_24h DESC, product_type DESC, product_venue DESC,
            quote_currency_id DESC, quote_display_symbol DESC, quote_increment DESC,
            quote_max_size DESC, quote_min_size DESC, quote_name DESC, status DESC,
            volume_24h DESC, volume_percentage_change_24h DESC, watched DESC
    ) = 1
),

responses AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
        CASE WHEN status_code = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
            THEN TRY_CAST(body AS JSON) END AS payload
    FROM api_responses
),
records AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(record_timestamp)) AS record_timestamp),
        try(decode(record_value)) AS message
    FROM topic_records
),

-- The messages of the topic, the capture files and the ticker responses, told apart by source.
texts AS (
    SELECT 'topic' AS source, * FROM records
    UNION ALL BY NAME
    SELECT
        'capture' AS source, file_path,
        unnest(regexp_split_to_array(file_text, '\r\n|\r|\n')) AS message
    FROM capture_files
    UNION ALL BY NAME
    SELECT
        'responses' AS source,
        json_object('event_type', endpoint, 'ingested_at', fetched_at, 'payload', payload)::VARCHAR
            AS message
    FROM responses
    WHERE endpoint = 'ticker' AND payload IS NOT NULL
),
messages AS (
    SELECT
        *,
        envelope ->> 'event_type' AS event_type,
        envelope ->> 'product_id' AS envelope_product,
        TRY_CAST(envelope ->> 'ingested_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ingested_at,
        envelope -> 'payload' AS payload
    FROM (
        SELECT
            *,
            CASE WHEN json_type(TRY_CAST(message AS JSON)) = 'OBJECT'
                THEN TRY_CAST(message AS JSON) END AS envelope
        FROM texts
    )
),
topic_messages AS (SELECT * FROM messages WHERE source = 'topic'),

typed_trades AS (
    SELECT
        source, file_path, record_partition, record_offset, trade_index, trade,
        event_type, ingested_at, best_ask, best_bid,
        trade ->> 'ask' AS ask,
        trade ->> 'bid' AS bid,
        trade ->> 'exchange' AS exchange,
        TRY_CAST(trade ->> 'price' AS DECIMAL(18, 2)) AS price,
        trade ->> 'product_id' AS product_id,
        trade ->> 'side' AS side,
        TRY_CAST(trade ->> 'size' AS DECIMAL(12, 10)) AS size,
        trade ->> 'time' AS "time",
        trade ->> 'trade_id' AS trade_id,
        TRY_CAST(trade ->> 'time' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS trade_timestamp
    FROM (
        SELECT
            source, file_path, record_partition, record_offset, event_type, ingested_at,
            TRY_CAST(payload ->> 'best_ask' AS DOUBLE) AS best_ask,
            TRY_CAST(payload ->> 'best_bid' AS DOUBLE) AS best_bid,
            unnest(json_extract(payload, '$.trades[*]')) AS trade,
            generate_subscripts(json_extract(payload, '$.trades[*]'), 1) - 1 AS trade_index
        FROM messages
        WHERE event_type = 'ticker'
    )
),
accepted_trades AS (
    SELECT *, price::DECIMAL(26, 2) * size AS value
    FROM typed_trades
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND size > 0
),
topic_trades AS (SELECT * FROM accepted_trades WHERE source = 'topic'),

topic_candles AS (
    SELECT
        record_partition, record_offset, event_type, envelope_product AS product_id, ingested_at,
        TRY_CAST(payload ->> 'close' AS DOUBLE) AS close,
        TRY_CAST(payload ->> 'high' AS DOUBLE) AS high,
        TRY_CAST(payload ->> 'low' AS DOUBLE) AS low,
        TRY_CAST(payload ->> 'open' AS DOUBLE) AS open,
        try(make_timestamp(regexp_extract(payload ->> 'start', '^-?\d+$')::BIGINT * 1000000))
            AS start,
        TRY_CAST(payload ->> 'volume' AS DOUBLE) AS volume
    FROM topic_messages
    WHERE event_type = 'candle'
),
topic_products AS (
    SELECT
        event_type, ingested_at,
        TRY_CAST(payload ->> 'approximate_quote_24h_volume' AS DECIMAL(18, 2))
            AS approximate_quote_24h_volume,
        payload ->> 'base_currency_id' AS base_currency_id,
        TRY_CAST(payload ->> 'base_increment' AS DOUBLE) AS base_increment,
        TRY_CAST(regexp_extract(payload ->> 'base_max_size', '^-?\d+$') AS BIGINT) AS base_max_size,
        TRY_CAST(payload ->> 'base_min_size' AS DOUBLE) AS base_min_size,
        payload ->> 'base_name' AS base_name,
        TRY_CAST(payload ->> 'new' AS BOOLEAN) AS "new",
        TRY_CAST(payload ->> 'new_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS new_at,
        TRY_CAST(payload ->> 'post_only' AS BOOLEAN) AS post_only,
        TRY_CAST(payload ->> 'price' AS DOUBLE) AS price,
        TRY_CAST(payload ->> 'price_increment' AS DOUBLE) AS price_increment,
        TRY_CAST(payload ->> 'price_percentage_change_24h' AS DECIMAL(18, 8))
            AS price_percentage_change_24h,
        payload ->> 'product_id' AS product_id,
        payload ->> 'product_type' AS product_type,
        payload ->> 'product_venue' AS product_venue,
        payload ->> 'quote_currency_id' AS quote_currency_id,
        payload ->> 'quote_display_symbol' AS quote_display_symbol,
        payload ->> 'quote_increment' AS quote_increment,
        payload ->> 'quote_max_size' AS quote_max_size,
        payload ->> 'quote_min_size' AS quote_min_size,
        payload ->> 'quote_name' AS quote_name,
        payload ->> 'status' AS status,
        TRY_CAST(payload ->> 'volume_24h' AS DECIMAL(18, 10)) AS volume_24h,
        TRY_CAST(payload ->> 'volume_percentage_change_24h' AS DOUBLE)
            AS volume_percentage_change_24h,
        TRY_CAST(payload ->> 'watched' AS BOOLEAN) AS watched
    FROM topic_messages
    WHERE event_type = 'product'
)
