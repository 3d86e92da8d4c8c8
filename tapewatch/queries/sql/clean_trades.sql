SELECT record_id, batch_id,
    trade_id, trader_id, trader_desk, stock_symbol, exchange, order_type, quantity, price, trade_value,
    timestamp, is_suspicious, suspicious_type, trade_timestamp, started_at AS ingestion_timestamp,
    quantity * price AS trade_value_calc
FROM scored_feed LEFT JOIN runs USING (batch_id)
