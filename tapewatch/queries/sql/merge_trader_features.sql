SELECT trader_id, trader_desk, count(*) AS total_trades, sum(quantity)::BIGINT AS total_quantity,
    avg(quantity) AS avg_quantity, max(quantity) AS max_quantity,
    sum(trade_value) AS total_trade_value, avg(trade_value) AS avg_trade_value,
    count(*) FILTER (is_suspicious) AS suspicious_trade_count,
    count(*) FILTER (suspicious_type = 'WASH_TRADE') AS wash_trade_count,
    count(*) FILTER (suspicious_type = 'SPOOFING') AS spoofing_count,
    floor(suspicious_trade_count * 10000 / total_trades + 0.5) / 100 AS suspicious_rate_pct,
    min(ingested_at) AS first_trade_at, max(ingested_at) AS last_trade_at
FROM (
    SELECT * FROM staged_history
    UNION ALL BY NAME
    SELECT *, started_at AS ingested_at FROM valid_feed LEFT JOIN runs USING (batch_id)
)
GROUP BY trader_id, trader_desk
