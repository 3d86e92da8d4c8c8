SELECT *, failures = 0 AS passed
FROM (
    SELECT 'unique' AS check_name, 'trade_id' AS column_name, count(*) AS failures
    FROM (SELECT trade_id FROM staged_history GROUP BY trade_id HAVING count(*) > 1)
    UNION ALL SELECT 'not_null', 'trade_id', count(*) FROM staged_history WHERE trade_id IS NULL
    UNION ALL SELECT 'not_null', 'trader_id', count(*) FROM staged_history WHERE trader_id IS NULL
    UNION ALL SELECT 'not_null', 'order_type', count(*) FROM staged_history WHERE order_type IS NULL
    UNION ALL SELECT 'not_null', 'quantity', count(*) FROM staged_history WHERE quantity IS NULL
    UNION ALL SELECT 'not_null', 'price', count(*) FROM staged_history WHERE price IS NULL
    UNION ALL SELECT 'accepted_values', 'order_type', count(DISTINCT order_type) FROM staged_history
    WHERE order_type NOT IN ('BUY', 'SELL')
)
