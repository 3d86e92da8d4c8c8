WITH alerts AS (
    SELECT risk_score,
        (SELECT last(outcome ORDER BY decided_at, decision_id)
            FROM decisions d WHERE d.record_id = s.record_id) AS state,
        unnest([if(rule_volume_spike, 'volume', NULL), if(rule_spoofing, 'spoofing', NULL),
            if(rule_price_deviation, 'price', NULL), if(rule_upstream_label, 'label', NULL), 'any']) AS rule_name
    FROM scored_feed s
    WHERE is_flagged
)
SELECT rule_name, count(risk_score) AS alert_count,
    count(*) FILTER (state = 'CONFIRMED') AS confirmed_count, count(*) FILTER (state = 'DISMISSED') AS dismissed_count,
    alert_count - confirmed_count - dismissed_count AS open_count,
    count(*) FILTER (state = 'CONFIRMED' AND risk_score = 1) AS sole_confirmed,
    count(*) FILTER (state = 'DISMISSED' AND risk_score = 1) AS sole_dismissed,
    confirmed_count / nullif(confirmed_count + dismissed_count, 0) AS confirmation_rate
FROM (SELECT unnest(['volume', 'spoofing', 'price', 'label', 'any']) AS rule_name)
LEFT JOIN alerts USING (rule_name)
GROUP BY rule_name
