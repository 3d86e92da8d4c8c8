SELECT batch_id,
    trade_id, trader_id, trader_desk, stock_symbol, exchange, order_type, quantity, price, trade_value,
    trade_timestamp, started_at AS ingestion_timestamp, avg_trader_quantity, volume_spike_ratio,
    avg_stock_price, price_deviation_pct, trader_trade_count, risk_score, is_flagged
FROM scored_messages LEFT JOIN runs USING (batch_id)
