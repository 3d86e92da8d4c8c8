SELECT record_id, batch_id, trade_id, risk_score AS old_score,
    (volume_spike_ratio >= 8)::INT + (quantity >= 30000)::INT + (deviation >= 15)::INT + rule_upstream_label::INT
        AS new_score,
    CASE WHEN old_score = 0 THEN 'raised' WHEN new_score = 0 THEN 'withdrawn' ELSE 'rescored' END AS alert_change
FROM scored_feed
WHERE old_score <> new_score
