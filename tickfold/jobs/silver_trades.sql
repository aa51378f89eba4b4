SELECT
    event_type, ingested_at, best_ask, best_bid, ask, bid, exchange, price, product_id, side, size,
    "time", trade_id, trade_timestamp
FROM topic_trades
