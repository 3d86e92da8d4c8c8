WITH drawn AS (
    SELECT *, ('0x' || md5('42:' || trade_id)[1:8])::BIGINT % 100 AS a,
        ('0x' || md5('42:' || trade_id)[9:16])::BIGINT AS b,
        CASE WHEN a < 90 THEN 'NONE' WHEN a < 95 THEN 'WASH_TRADE' ELSE 'SPOOFING' END AS scenario,
        CASE WHEN a < 90 THEN quantity WHEN a < 95 THEN 5000 + b % 15001 ELSE 50000 + b % 150001 END::INT AS shares
    FROM valid_feed
),
legs AS (
    SELECT *, 0 AS leg FROM drawn UNION ALL SELECT *, 1 FROM drawn WHERE scenario = 'WASH_TRADE'
)
SELECT record_id, leg, scenario, batch_id, trade_id || if(leg = 1, '-S', '') AS trade_id, trader_id, trader_desk,
    stock_symbol, if(scenario = 'WASH_TRADE', 'NSE', exchange) AS exchange,
    CASE WHEN a < 90 THEN order_type WHEN a < 95 AND leg = 0 THEN 'BUY' ELSE 'SELL' END AS order_type,
    shares AS quantity, price, if(a < 90, trade_value, round(shares * price, 2)) AS trade_value, timestamp,
    if(a < 90, is_suspicious, true) AS is_suspicious, if(a < 90, suspicious_type, scenario) AS suspicious_type
FROM legs
