WITH cells (batch_id, field_name, value, is_odd) AS (
    SELECT batch_id, 'trade_id', trade_id, regexp_matches(trade_id, '^$|^ | $') FROM trade_feed
    UNION ALL SELECT batch_id, 'trader_id', trader_id, regexp_matches(trader_id, '^$|^ | $') FROM trade_feed
    UNION ALL SELECT batch_id, 'trader_desk', trader_desk, regexp_matches(trader_desk, '^$|^ | $') FROM trade_feed
    UNION ALL SELECT batch_id, 'stock_symbol', stock_symbol, regexp_matches(stock_symbol, '^$|^ | $') FROM trade_feed
    UNION ALL SELECT batch_id, 'exchange', exchange, regexp_matches(exchange, '^$|^ | $') FROM trade_feed
    UNION ALL SELECT batch_id, 'order_type', order_type, regexp_matches(order_type, '^$|^ | $') FROM trade_feed
    UNION ALL SELECT batch_id, 'timestamp', timestamp, regexp_matches(timestamp, '^$|^ | $') FROM trade_feed
    UNION ALL SELECT batch_id, 'suspicious_type', suspicious_type,
        regexp_matches(suspicious_type, '^$|^ | $') FROM trade_feed
    UNION ALL SELECT batch_id, 'quantity', if(quantity = 0, '0', quantity::TEXT),
        quantity <= 0 OR NOT isfinite(quantity) FROM trade_feed
    UNION ALL SELECT batch_id, 'price', if(price = 0, '0', price::TEXT),
        price <= 0 OR NOT isfinite(price) FROM trade_feed
    UNION ALL SELECT batch_id, 'trade_value', if(trade_value = 0, '0', trade_value::TEXT),
        trade_value <= 0 OR NOT isfinite(trade_value) FROM trade_feed
    UNION ALL SELECT batch_id, 'is_suspicious', is_suspicious::TEXT, false FROM trade_feed
)
SELECT batch_id, field_name, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (is_odd) AS odd_count, count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY batch_id, field_name
