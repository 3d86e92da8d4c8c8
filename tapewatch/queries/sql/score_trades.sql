SELECT record_id, batch_id, trade_id, trader_id, stock_symbol, quantity, price,
    avg_trader_quantity, volume_spike_ratio, avg_stock_price, price_deviation_pct, trader_trade_count,
    rule_volume_spike, rule_spoofing, rule_price_deviation, rule_upstream_label, risk_score, is_flagged
FROM scored_feed
