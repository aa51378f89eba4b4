SELECT DISTINCT product_id, trade_id, trade_timestamp, side, price, size FROM topic_trades
