WITH traders AS (
    SELECT sum(quantity) AS shares, floor(count(*) FILTER (is_suspicious) * 10000 / count(*) + 0.5) / 100 AS rate
    FROM staged_history
    GROUP BY trader_id, trader_desk
),
trades AS (
    SELECT quantity, avg(price) OVER (PARTITION BY ingested_at, stock_symbol) AS mean_price,
        (quantity / avg(quantity) OVER (PARTITION BY ingested_at, trader_id) >= 5)::INT + (quantity >= 50000)::INT
            + (abs((price - mean_price) / mean_price * 100) >= 20)::INT + (is_suspicious IS TRUE)::INT AS score
    FROM valid_history
)
SELECT model, band, count(*) AS row_count, sum(shares)::BIGINT AS total_quantity
FROM (
    SELECT 'stg_trades' AS model, 'ALL' AS band, quantity AS shares FROM staged_history
    UNION ALL
    SELECT 'int_trader_features', 'ALL', shares FROM traders
    UNION ALL
    SELECT 'mart_trader_risk', label, shares FROM traders JOIN trader_bands ON rate >= from_pct AND rate < below_pct
    UNION ALL
    SELECT 'mart_flagged_trades', ['LOW', 'MEDIUM', 'HIGH', 'HIGH'][score], quantity FROM trades WHERE score > 0
)
GROUP BY model, band
