WITH staged AS (
    SELECT * FROM staged_history UNION ALL BY NAME SELECT * FROM valid_feed
),
traders AS (
    SELECT floor(count(*) FILTER (is_suspicious) * 10000 / count(*) + 0.5) / 100 AS rate
    FROM staged
    GROUP BY trader_id, trader_desk
),
checks AS (
    SELECT 'unique' AS check_name, 'trade_id' AS column_name, count(*) AS failures
    FROM (SELECT trade_id FROM staged GROUP BY trade_id HAVING count(*) > 1)
    UNION ALL SELECT 'not_null', 'trade_id', count(*) FROM staged WHERE trade_id IS NULL
    UNION ALL SELECT 'not_null', 'trader_id', count(*) FROM staged WHERE trader_id IS NULL
    UNION ALL SELECT 'not_null', 'order_type', count(*) FROM staged WHERE order_type IS NULL
    UNION ALL SELECT 'not_null', 'quantity', count(*) FROM staged WHERE quantity IS NULL
    UNION ALL SELECT 'not_null', 'price', count(*) FROM staged WHERE price IS NULL
    UNION ALL SELECT 'accepted_values', 'order_type', count(DISTINCT order_type) FROM staged
    WHERE order_type NOT IN ('BUY', 'SELL')
)
SELECT 'table' AS section, 'raw_trades' AS item,
    (SELECT count(*) FROM trade_history) + (SELECT count(*) FROM valid_feed) AS amount
UNION ALL SELECT 'table', 'cleaned_trades', count(*) FROM valid_feed
UNION ALL SELECT 'table', 'flagged_trades', count(*) FROM scored_feed WHERE is_flagged
UNION ALL SELECT 'table', 'stg_trades', count(*) FROM staged
UNION ALL
SELECT 'trade_level', risk_level, count(record_id)
FROM (VALUES ('HIGH'), ('MEDIUM'), ('LOW')) levels (risk_level) LEFT JOIN scored_feed USING (risk_level)
GROUP BY risk_level
UNION ALL
SELECT 'trader_label', label, count(rate)
FROM trader_bands LEFT JOIN traders ON rate >= from_pct AND rate < below_pct
GROUP BY label
UNION ALL SELECT 'check', check_name || ':' || column_name, failures FROM checks
