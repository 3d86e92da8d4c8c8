WITH lags AS (
    SELECT batch_id, epoch_us(r.started_at) - micros AS waited,
        trade_timestamp < (SELECT max(started_at) FROM runs WHERE started_at < r.started_at) AS is_late
    FROM timed_feed JOIN runs r USING (batch_id)
)
SELECT batch_id, count(*) AS trade_count, count(*) FILTER (waited < 0) AS ahead_count,
    count(*) FILTER (is_late) AS late_count,
    list(waited ORDER BY waited)[ceil(trade_count / 2)::BIGINT] AS median_lag_micros,
    list(waited ORDER BY waited)[ceil(95 * trade_count / 100)::BIGINT] AS p95_lag_micros,
    max(waited) AS max_lag_micros
FROM lags
GROUP BY batch_id
