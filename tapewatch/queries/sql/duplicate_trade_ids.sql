SELECT trade_id, count(*) AS row_count,
    count(DISTINCT (trader_id, stock_symbol, order_type, quantity, price)) AS version_count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM staged_history
GROUP BY trade_id
HAVING count(*) > 1
