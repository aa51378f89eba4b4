SELECT message, event_type, min(file_path) AS source_path, count(*) AS copies
FROM messages
WHERE source = 'capture'
    AND event_type IN ('ticker', 'candle', 'product')
    AND encode(message) NOT IN (SELECT record_value FROM records WHERE record_value IS NOT NULL)
GROUP BY ALL
