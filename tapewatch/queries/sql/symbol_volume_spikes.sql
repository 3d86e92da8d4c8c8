WITH days AS (
    SELECT stock_symbol, trade_date, sum(shares)::BIGINT AS volume,
        first(trader_id ORDER BY shares DESC, trader_id) AS top_trader_id, max(shares)::BIGINT AS top_trader_volume
    FROM (SELECT stock_symbol, trade_date, trader_id, sum(quantity) AS shares FROM timed_feed GROUP BY ALL)
    GROUP BY stock_symbol, trade_date
)
SELECT stock_symbol, trade_date, volume, avg(volume) OVER recent AS baseline_volume,
    volume / baseline_volume AS volume_ratio, top_trader_id, top_trader_volume
FROM days
WINDOW recent AS (PARTITION BY stock_symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3 AND volume_ratio >= 5
