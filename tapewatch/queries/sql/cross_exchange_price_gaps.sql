SELECT t.record_id, stock_symbol, upper(t.exchange) AS exchange, t.price,
    o.record_id AS other_record_id, upper(o.exchange) AS other_exchange, o.price AS other_price,
    (t.price - o.price) / o.price * 100 AS gap_pct
FROM timed_feed t JOIN timed_feed o USING (stock_symbol)
WHERE upper(o.exchange) <> upper(t.exchange) AND t.micros - o.micros BETWEEN 0 AND 300000000
    AND (o.micros < t.micros OR o.record_id < t.record_id)
QUALIFY row_number() OVER (PARTITION BY t.record_id ORDER BY o.micros DESC, o.record_id DESC) = 1
    AND abs(gap_pct) >= 5
