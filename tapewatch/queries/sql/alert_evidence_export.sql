SELECT record_id, trade_id, trader_id, stock_symbol, trade_timestamp, risk_score,
    coalesce(list(record_id) OVER (own ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []) AS records_before,
    coalesce(list(record_id) OVER (own ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), []) AS records_after
FROM timed_feed
WINDOW own AS (PARTITION BY trader_id, stock_symbol ORDER BY micros, record_id)
QUALIFY risk_score >= 3
