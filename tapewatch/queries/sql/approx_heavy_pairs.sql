SELECT trader_id, stock_symbol, count(*) AS approx_trades, sum(count(*)) OVER ()::BIGINT AS total_trades
FROM valid_feed
GROUP BY trader_id, stock_symbol
QUALIFY approx_trades * 1000 >= total_trades
