WITH first_copies AS (
    SELECT * FROM timed_feed
    QUALIFY record_id = min(record_id)
        OVER (PARTITION BY trade_id, trader_id, stock_symbol, order_type, quantity, price, micros)
),
steps AS (
    SELECT *, order_type = lag(order_type) OVER own AND micros - lag(micros) OVER own <= 60000000
        AND CASE order_type WHEN 'BUY' THEN price > lag(price) OVER own WHEN 'SELL' THEN price < lag(price) OVER own END
        AS continues
    FROM first_copies
    WINDOW own AS (PARTITION BY trader_id, stock_symbol ORDER BY micros, record_id)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY trader_id, stock_symbol ORDER BY micros, record_id) AS run
    FROM steps
)
SELECT first(record_id ORDER BY micros, record_id) AS first_record_id, trader_id, stock_symbol, order_type,
    min(trade_timestamp) AS started_at, max(trade_timestamp) AS ended_at, count(*) AS trade_count,
    sum(quantity)::BIGINT AS total_quantity,
    (last(price ORDER BY micros, record_id) / first(price ORDER BY micros, record_id) - 1) * 100 AS move_pct
FROM numbered
GROUP BY trader_id, stock_symbol, order_type, run
HAVING trade_count >= 4
