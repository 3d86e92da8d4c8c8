SELECT record_id, trade_id, trader_id, quantity, price, trade_value, round(quantity * price, 2) AS expected_value,
    if(trade_value IS NULL, 'missing', 'differs') AS problem
FROM valid_feed
WHERE trade_value IS NULL OR NOT isfinite(trade_value) OR abs(trade_value - quantity * price) > 0.01
