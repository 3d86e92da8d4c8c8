SELECT if(order_type IS NULL, 'not_null', 'accepted_values') AS check_name,
    trade_id, trader_id, trader_desk, order_type, ingested_at AS ingestion_timestamp
FROM staged_history
WHERE order_type IS NULL OR order_type NOT IN ('BUY', 'SELL')
