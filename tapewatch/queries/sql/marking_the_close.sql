WITH session AS (
    SELECT *, trade_timestamp::TIME >= TIME '15:15:00' AS is_closing
    FROM timed_feed
    WHERE trade_timestamp::TIME BETWEEN TIME '09:15:00' AND TIME '15:30:00' AND isodow(trade_date) <= 5
),
days AS (
    SELECT stock_symbol, trade_date,
        sum(quantity * price) FILTER (NOT is_closing) / sum(quantity) FILTER (NOT is_closing) AS day_price,
        sum(quantity * price) FILTER (is_closing) / sum(quantity) FILTER (is_closing) AS closing_price,
        (closing_price - day_price) / day_price * 100 AS move_pct,
        sum(quantity) FILTER (is_closing)::BIGINT AS closing_volume
    FROM session
    GROUP BY stock_symbol, trade_date
),
traders AS (
    SELECT stock_symbol, trade_date, trader_id,
        sum(CASE order_type WHEN 'BUY' THEN quantity WHEN 'SELL' THEN -quantity ELSE 0 END)::BIGINT AS net_quantity
    FROM session
    WHERE is_closing
    GROUP BY ALL
)
SELECT *, net_quantity * sign(move_pct) / closing_volume AS volume_share
FROM days JOIN traders USING (stock_symbol, trade_date)
WHERE abs(move_pct) >= 2 AND volume_share >= 0.5
QUALIFY row_number() OVER (PARTITION BY stock_symbol, trade_date ORDER BY volume_share DESC, trader_id) = 1
