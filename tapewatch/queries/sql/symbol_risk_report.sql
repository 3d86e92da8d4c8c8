SELECT stock_symbol, count(*) AS trade_count,
    count(*) FILTER (rule_volume_spike) AS volume_hits, count(*) FILTER (rule_spoofing) AS spoofing_hits,
    count(*) FILTER (rule_price_deviation) AS price_hits, count(*) FILTER (rule_upstream_label) AS label_hits,
    count(*) FILTER (is_flagged) AS flagged_count, count(DISTINCT trader_id) FILTER (is_flagged) AS flagged_traders,
    max(trader_alerts) / nullif(flagged_count, 0) AS top_trader_share
FROM (
    SELECT *, count(*) FILTER (is_flagged) OVER (PARTITION BY stock_symbol, trader_id) AS trader_alerts
    FROM scored_feed
)
GROUP BY stock_symbol
