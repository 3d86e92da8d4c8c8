SELECT t.trader_id, count(DISTINCT t.record_id) AS trade_count,
    count(DISTINCT t.record_id) FILTER (o.record_id IS NOT NULL) AS ahead_count,
    count(DISTINCT o.record_id) AS orders_preceded, ahead_count / trade_count AS ahead_share
FROM timed_feed t
LEFT JOIN timed_feed o
    ON o.quantity >= 50000 AND o.stock_symbol = t.stock_symbol AND o.order_type = t.order_type
    AND o.trader_id <> t.trader_id
    AND o.micros - t.micros BETWEEN 0 AND 60000000 AND (o.micros > t.micros OR o.record_id > t.record_id)
WHERE t.quantity < 50000 AND t.order_type IN ('BUY', 'SELL')
GROUP BY t.trader_id
HAVING orders_preceded >= 1
