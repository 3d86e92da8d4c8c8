WITH traders AS (
    SELECT trader_id, count(*) AS trade_count,
        count(*) FILTER (any_data_rule) AS rule_hit_count, count(*) FILTER (is_suspicious) AS labelled_count,
        floor(rule_hit_count * 10000 / trade_count + 0.5) / 100 AS rule_rate_pct,
        floor(labelled_count * 10000 / trade_count + 0.5) / 100 AS label_rate_pct
    FROM scored_feed
    GROUP BY trader_id
)
SELECT traders.*, r.label AS rule_band, l.label AS label_band
FROM traders
JOIN trader_bands r ON rule_rate_pct >= r.from_pct AND rule_rate_pct < r.below_pct
JOIN trader_bands l ON label_rate_pct >= l.from_pct AND label_rate_pct < l.below_pct
