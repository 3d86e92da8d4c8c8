SELECT trade_id, trader_id, stock_symbol, order_type, quantity, price, trade_value, suspicious_type, risk_score,
    volume_spike_ratio, price_deviation_pct, rule_volume_spike, rule_spoofing, rule_price_deviation, risk_level
FROM scored_feed
WHERE is_flagged
ORDER BY risk_score DESC
