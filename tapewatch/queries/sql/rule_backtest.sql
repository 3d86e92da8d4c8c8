WITH outcomes AS (
    SELECT is_suspicious, unnest(['volume', 'spoofing', 'price', 'any']) AS rule_name,
        unnest([rule_volume_spike, rule_spoofing, rule_price_deviation, any_data_rule]) AS met
    FROM scored_feed
)
SELECT rule_name,
    count(*) FILTER (met AND is_suspicious) AS true_positives,
    count(*) FILTER (met AND NOT is_suspicious) AS false_positives,
    count(*) FILTER (NOT met AND is_suspicious) AS false_negatives,
    count(*) FILTER (NOT met AND NOT is_suspicious) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM unnest(['volume', 'spoofing', 'price', 'any']) rules (rule_name) LEFT JOIN outcomes USING (rule_name)
GROUP BY rule_name
