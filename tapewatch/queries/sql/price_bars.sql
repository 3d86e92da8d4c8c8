SELECT stock_symbol, time_bucket(INTERVAL 5 MINUTE, trade_timestamp) AS bar_start,
    first(price ORDER BY micros, record_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY micros, record_id) AS close_price, count(*) AS trade_count,
    sum(quantity)::BIGINT AS volume, sum(quantity * price) / volume AS weighted_price
FROM timed_feed
GROUP BY stock_symbol, bar_start
