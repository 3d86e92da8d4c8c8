SELECT record_id, trade_id, trader_id, stock_symbol, trade_timestamp,
    CASE
        WHEN isodow(trade_date) > 5 THEN 'weekend'
        WHEN trade_timestamp::TIME < TIME '09:15:00' THEN 'before_open'
        WHEN trade_timestamp::TIME > TIME '15:30:00' THEN 'after_close'
    END AS reason
FROM timed_feed
WHERE reason IS NOT NULL
