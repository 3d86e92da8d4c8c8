WITH alerts_at_runs AS (
    SELECT seen.batch_id, risk_level, raising.started_at AS raised_at,
        last(outcome ORDER BY decided_at, decision_id) AS state, coalesce(state = 'REOPENED', true) AS is_open
    FROM scored_feed s
    JOIN runs raising USING (batch_id)
    JOIN runs seen ON seen.started_at >= raising.started_at
    LEFT JOIN decisions d ON d.record_id = s.record_id AND d.decided_at <= seen.started_at
    WHERE is_flagged
    GROUP BY seen.batch_id, s.record_id, risk_level, raised_at
)
SELECT batch_id, risk_level, count(raised_at) AS raised_count, count(*) FILTER (is_open) AS open_count,
    count(*) FILTER (state = 'REOPENED') AS reopened_count,
    count(*) FILTER (is_open AND raised_at < started_at - INTERVAL 72 HOUR) AS overdue_count,
    min(raised_at) FILTER (is_open) AS oldest_open_at
FROM (SELECT *, unnest(['HIGH', 'MEDIUM', 'LOW']) AS risk_level FROM runs)
LEFT JOIN alerts_at_runs USING (batch_id, risk_level)
GROUP BY batch_id, risk_level
