WITH trades AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY trader_id ORDER BY micros) AS pause FROM timed_feed
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY trader_id ORDER BY micros) AS spell FROM trades
)
SELECT trader_id, min(trade_timestamp) AS session_start, max(trade_timestamp) AS session_end,
    count(*) AS trade_count, sum(quantity)::BIGINT AS total_quantity, max(quantity) AS max_quantity,
    count(*) FILTER (is_suspicious) AS suspicious_count
FROM numbered
GROUP BY trader_id, spell
