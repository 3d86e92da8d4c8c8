SELECT batch_id, topic_partition, msg_offset,
    CASE
        WHEN coalesce(trade_id, trader_id, trader_desk, stock_symbol, exchange, order_type, timestamp,
            suspicious_type) IS NULL AND coalesce(quantity, price, trade_value) IS NULL AND is_suspicious IS NULL
            THEN 'unreadable'
        WHEN trade_id IS NULL THEN 'no_trade_id'
        WHEN trader_id IS NULL THEN 'no_trader_id'
        WHEN stock_symbol IS NULL THEN 'no_stock_symbol'
        WHEN quantity IS NULL THEN 'no_quantity'
        WHEN price IS NULL THEN 'no_price'
        WHEN quantity <= 0 THEN 'bad_quantity'
        WHEN price <= 0 OR NOT isfinite(price) THEN 'bad_price'
    END AS reason,
    octet_length(msg_value)::INT AS value_bytes
FROM decoded_messages JOIN trade_messages USING (batch_id, topic_partition, msg_offset)
WHERE reason IS NOT NULL
