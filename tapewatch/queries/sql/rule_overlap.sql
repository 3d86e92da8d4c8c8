SELECT rule_volume_spike, rule_spoofing, rule_price_deviation, rule_upstream_label, risk_score,
    count(*) AS trade_count, count(DISTINCT trader_id) AS trader_count, sum(quantity)::BIGINT AS total_quantity
FROM scored_feed
GROUP BY ALL
