WITH traders AS (
    SELECT trader_id, avg(quantity) AS usual_quantity FROM valid_history GROUP BY trader_id
),
symbols AS (
    SELECT stock_symbol, avg(price) AS usual_price
    FROM (SELECT * FROM valid_history QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY stock_symbol))
    GROUP BY stock_symbol
)
SELECT record_id, trade_id, usual_quantity, usual_price,
    coalesce(quantity / usual_quantity >= 5, false) AS rule_volume_spike,
    quantity >= 50000 AS rule_spoofing,
    coalesce(abs((price - usual_price) / usual_price * 100) >= 20, false) AS rule_price_deviation,
    rule_volume_spike::INT + rule_spoofing::INT + rule_price_deviation::INT + (is_suspicious IS TRUE)::INT
        AS risk_score
FROM valid_feed LEFT JOIN traders USING (trader_id) LEFT JOIN symbols USING (stock_symbol)
