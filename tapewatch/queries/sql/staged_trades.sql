SELECT trade_id, trader_id, trader_desk, stock_symbol, upper(exchange) AS exchange, order_type, quantity, price,
    trade_value, is_suspicious, coalesce(suspicious_type, 'NORMAL') AS suspicious_type,
    ingested_at AS ingestion_timestamp,
    CASE stored_side WHEN 'BUY' THEN quantity * price WHEN 'SELL' THEN -quantity * price END AS signed_trade_value
FROM staged_history
