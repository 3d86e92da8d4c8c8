SELECT stock_symbol, time_bucket(INTERVAL 15 MINUTE, trade_timestamp) AS window_start, count(*) AS trade_count,
    sum(quantity)::BIGINT AS volume, min(price) AS low_price, max(price) AS high_price,
    sum(quantity * price) / volume AS weighted_price, count(*) FILTER (quantity >= 50000) AS large_count
FROM scored_messages
WHERE trade_timestamp IS NOT NULL
GROUP BY stock_symbol, window_start
