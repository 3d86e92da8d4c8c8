WITH traders AS (
    SELECT trader_id, trader_desk, count(*) AS total_trades, sum(quantity)::BIGINT AS total_quantity,
        avg(quantity) AS avg_quantity, max(quantity) AS max_quantity,
        sum(trade_value) AS total_trade_value,
        count(*) FILTER (is_suspicious) AS suspicious_trade_count,
        count(*) FILTER (suspicious_type = 'WASH_TRADE') AS wash_trade_count,
        count(*) FILTER (suspicious_type = 'SPOOFING') AS spoofing_count,
        floor(suspicious_trade_count * 10000 / total_trades + 0.5) / 100 AS suspicious_rate_pct,
        min(ingested_at) AS first_trade_at, max(ingested_at) AS last_trade_at
    FROM staged_history
    GROUP BY trader_id, trader_desk
)
SELECT traders.*, label AS trader_risk_label
FROM traders JOIN trader_bands ON suspicious_rate_pct >= from_pct AND suspicious_rate_pct < below_pct
