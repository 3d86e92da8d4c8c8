SELECT t.record_id, t.trader_id, t.stock_symbol, t.order_type, t.quantity,
    last(m.price ORDER BY m.micros, m.record_id) FILTER (m.micros < t.micros) AS price_before,
    last(m.price ORDER BY m.micros, m.record_id) FILTER (m.micros > t.micros) AS price_after,
    (price_after - price_before) / price_before * 100 AS move_pct
FROM timed_feed t
LEFT JOIN timed_feed m
    ON m.stock_symbol = t.stock_symbol AND m.quantity < 50000 AND abs(m.micros - t.micros) <= 900000000
WHERE t.quantity >= 50000
GROUP BY t.record_id, t.trader_id, t.stock_symbol, t.order_type, t.quantity
