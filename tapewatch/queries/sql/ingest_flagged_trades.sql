SELECT batch_id, trade_id, trader_id, stock_symbol, order_type, quantity, price, trade_value, suspicious_type,
    risk_score, volume_spike_ratio, price_deviation_pct, trade_timestamp,
    rule_volume_spike, rule_spoofing, rule_price_deviation
FROM scored_messages
WHERE is_flagged
