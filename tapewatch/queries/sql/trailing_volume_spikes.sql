SELECT *, quantity / baseline_quantity AS volume_spike_ratio
FROM (
    SELECT record_id, trader_id, trade_timestamp, quantity,
        count(*) OVER recent::INT AS baseline_trades, avg(quantity) OVER recent AS baseline_quantity
    FROM timed_feed
    WINDOW recent AS (PARTITION BY trader_id ORDER BY micros, record_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
WHERE baseline_trades >= 5 AND volume_spike_ratio >= 5
