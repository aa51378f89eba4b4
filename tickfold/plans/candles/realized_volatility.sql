SELECT
    product_id,
    start::DATE AS trade_day,
    count(*) AS return_count,
    sqrt(sum(log_return ** 2)) AS volatility,
    sqrt(sum(if(log_return < 0, log_return ** 2, 0))) AS downside_volatility,
    max(abs(log_return)) AS largest_move
FROM minute_returns
GROUP BY ALL
