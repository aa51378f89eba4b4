SELECT * EXCLUDE (record_partition, record_offset) FROM topic_candles
