SELECT record_id, trade_id, trade_date, mean_quantity AS avg_trader_quantity, mean_price AS avg_stock_price,
    day_score AS risk_score, day_score >= 1 AS is_flagged
FROM (
    SELECT *, avg(quantity) OVER (PARTITION BY trade_date, trader_id) AS mean_quantity,
        avg(price) OVER (PARTITION BY trade_date, stock_symbol) AS mean_price,
        (quantity / mean_quantity >= 5)::INT + rule_spoofing::INT
            + (abs((price - mean_price) / mean_price * 100) >= 20)::INT + rule_upstream_label::INT AS day_score
    FROM timed_feed
)
