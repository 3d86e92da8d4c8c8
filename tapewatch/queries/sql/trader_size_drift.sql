WITH classes (low, high) AS (
    VALUES (1, 99), (100, 999), (1000, 4999), (5000, 49999), (50000, 2147483647)
),
trades AS (
    SELECT trader_id, quantity, true AS is_stored FROM valid_history
    UNION ALL
    SELECT trader_id, quantity, false FROM valid_feed
),
shares AS (
    SELECT trader_id, count(*) FILTER (is_stored) AS history_trades, count(*) FILTER (NOT is_stored) AS feed_trades,
        (count(*) FILTER (is_stored AND quantity BETWEEN low AND high) + 1) / (history_trades + 5) AS past,
        (count(*) FILTER (NOT is_stored AND quantity BETWEEN low AND high) + 1) / (feed_trades + 5) AS present
    FROM trades, classes
    GROUP BY trader_id, low
)
SELECT trader_id, history_trades, feed_trades, sum((present - past) * ln(present / past)) AS drift,
    drift >= 0.25 AS is_shifted
FROM shares
WHERE history_trades >= 20 AND feed_trades >= 20
GROUP BY trader_id, history_trades, feed_trades
