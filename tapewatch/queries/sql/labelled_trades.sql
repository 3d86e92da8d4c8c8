SELECT record_id, suspicious_type, trader_id, stock_symbol, quantity FROM trade_feed WHERE is_suspicious
