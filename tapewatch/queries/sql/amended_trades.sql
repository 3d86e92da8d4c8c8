SELECT trade_id, trader_id, stock_symbol, count(*) AS report_count, count(*) - count(batch_id) AS stored_count,
    min(quantity) AS min_quantity, max(quantity) AS max_quantity, min(price) AS min_price, max(price) AS max_price,
    max(batch_id) AS last_batch_id, count(DISTINCT quantity >= 50000) = 2 AS crosses_size_limit
FROM (FROM valid_feed UNION ALL BY NAME FROM valid_history)
GROUP BY trade_id, trader_id, stock_symbol
HAVING count(DISTINCT (quantity, price)) > 1
