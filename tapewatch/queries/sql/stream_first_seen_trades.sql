SELECT trade_id, record_id, batch_id, trader_id, stock_symbol, order_type, quantity, price
FROM valid_feed
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY batch_id, record_id) = 1
