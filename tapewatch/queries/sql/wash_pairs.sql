SELECT buy_record_id, sell_record_id, buy_trade_id, sell_trade_id, buyer AS trader_id,
    stock_symbol, quantity, price, gap_micros
FROM opposite_trades
WHERE buyer = seller
