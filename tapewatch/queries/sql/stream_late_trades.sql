SELECT record_id, batch_id, trade_id, stock_symbol, trade_timestamp, max(trade_timestamp) OVER earlier AS latest_seen
FROM timed_feed
WINDOW earlier AS (PARTITION BY stock_symbol ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY trade_timestamp < latest_seen - INTERVAL 60 MINUTE
