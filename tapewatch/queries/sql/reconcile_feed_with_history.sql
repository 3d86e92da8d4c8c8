SELECT f.record_id, f.batch_id, trade_id, count(*) AS stored_rows, max(h.ingested_at) AS last_stored_at,
    if(bool_or(f.trader_id = h.trader_id AND f.stock_symbol = h.stock_symbol AND f.quantity = h.quantity
        AND f.price = h.price AND f.order_type IS NOT DISTINCT FROM h.order_type), 'resent', 'changed') AS status
FROM valid_feed f JOIN valid_history h USING (trade_id)
GROUP BY f.record_id, f.batch_id, trade_id
