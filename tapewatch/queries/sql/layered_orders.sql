WITH placed AS (
    SELECT * FROM usable_events WHERE event_type = 'NEW' QUALIFY step = min(step) OVER (PARTITION BY order_id)
),
later AS (
    SELECT DISTINCT p.* EXCLUDE (event_type, happened_at), p.happened_at AS placed_at, e.event_type, e.happened_at
    FROM placed p JOIN usable_events e ON e.order_id = p.order_id AND e.happened_at >= p.happened_at
),
layers AS (
    SELECT * FROM later WHERE event_type = 'CANCEL' QUALIFY happened_at = min(happened_at) OVER (PARTITION BY order_id)
)
SELECT f.order_id, f.happened_at AS filled_at, f.trader_id, f.stock_symbol, f.side, count(*) AS layer_count,
    count(DISTINCT l.price) AS price_levels, sum(l.quantity)::BIGINT AS layered_quantity,
    min(l.placed_at) AS first_placed_at, max(l.happened_at) AS last_cancelled_at
FROM later f
JOIN layers l ON l.trader_id = f.trader_id AND l.stock_symbol = f.stock_symbol AND l.side <> f.side
    AND f.happened_at BETWEEN l.placed_at AND l.placed_at + INTERVAL 60 SECOND
    AND l.happened_at BETWEEN f.happened_at AND f.happened_at + INTERVAL 60 SECOND
WHERE f.event_type = 'FILL'
GROUP BY ALL
HAVING layer_count >= 3
