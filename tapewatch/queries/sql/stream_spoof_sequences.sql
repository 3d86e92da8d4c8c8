SELECT * EXCLUDE (large_trade_id, small_trade_id) FROM spoofs
