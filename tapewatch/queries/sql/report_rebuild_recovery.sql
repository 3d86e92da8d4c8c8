WITH staged AS (
    SELECT *, true AS is_current FROM staged_history
    UNION ALL
    SELECT *, false FROM staged_history WHERE ingestion_timestamp < (SELECT max(ingestion_timestamp) FROM trade_history)
),
models AS (
    SELECT is_current, 'stg_trades' AS model, quantity AS shares FROM staged
    UNION ALL
    SELECT is_current, unnest(['int_trader_features', 'mart_trader_risk']), sum(quantity)
    FROM staged
    GROUP BY is_current, trader_id, trader_desk
    UNION ALL
    SELECT is_current, 'mart_flagged_trades', quantity
    FROM staged
    WHERE stock_symbol IS NOT NULL
    WINDOW symbol AS (PARTITION BY is_current, ingested_at, stock_symbol)
    QUALIFY quantity / avg(quantity) OVER (PARTITION BY is_current, ingested_at, trader_id) >= 5 OR quantity >= 50000
        OR abs((price - avg(price) OVER symbol) / avg(price) OVER symbol * 100) >= 20 OR is_suspicious
),
readings AS (
    SELECT *, phase = 'retried' OR (model = 'stg_trades' AND phase <> 'built') AS is_current
    FROM (SELECT unnest(['built', 'failed', 'timed_out', 'retried']) AS phase),
        (SELECT unnest(['stg_trades', 'int_trader_features', 'mart_trader_risk', 'mart_flagged_trades']) AS model)
)
SELECT phase, model, count(shares) AS row_count, coalesce(sum(shares), 0)::BIGINT AS total_quantity
FROM readings LEFT JOIN models USING (model, is_current)
GROUP BY phase, model
