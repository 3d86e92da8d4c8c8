WITH alerts AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY trader_id, stock_symbol ORDER BY micros, record_id) AS pause
    FROM timed_feed
    WHERE is_flagged
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
        OVER (PARTITION BY trader_id, stock_symbol ORDER BY micros, record_id) AS episode
    FROM alerts
)
SELECT first(record_id ORDER BY micros, record_id) AS case_id, trader_id, stock_symbol,
    min(trade_timestamp) AS opened_at, max(trade_timestamp) AS closed_at,
    count(*) AS alert_count, max(risk_score) AS max_score, sum(quantity)::BIGINT AS total_quantity
FROM numbered
GROUP BY trader_id, stock_symbol, episode
