SELECT buy_record_id, sell_record_id, buyer AS trader_id, stock_symbol, quantity, price, detected_batch_id
FROM opposite_trades
WHERE buyer = seller
