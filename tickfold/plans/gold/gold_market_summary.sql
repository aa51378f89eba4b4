SELECT *
FROM newest_snapshots
JOIN (
    SELECT product_id, max(best_bid) AS max_bid, max(best_ask) AS max_ask
    FROM trades
    GROUP BY product_id
) USING (product_id)
