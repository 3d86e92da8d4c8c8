WITH baselines AS (
    SELECT trader_id, batch_id, list(avg(quantity)) OVER earlier AS means
    FROM valid_feed
    GROUP BY trader_id, batch_id
    WINDOW earlier AS (PARTITION BY trader_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, quantity / baseline_quantity AS volume_spike_ratio
FROM (
    SELECT record_id, batch_id, trader_id, quantity,
        list_reduce(means, lambda baseline, mean: 0.8 * baseline + 0.2 * mean) AS baseline_quantity
    FROM valid_feed JOIN baselines USING (trader_id, batch_id)
)
WHERE volume_spike_ratio >= 5 - 1e-9
