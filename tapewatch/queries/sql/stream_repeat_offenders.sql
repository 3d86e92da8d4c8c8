WITH batches AS (
    SELECT trader_id, batch_id, count(*) FILTER (risk_score >= 2) AS serious FROM scored_feed GROUP BY ALL
)
SELECT trader_id, latest.batch_id, count(*)::INT AS streak_length, sum(earlier.serious)::BIGINT AS streak_alerts
FROM batches latest JOIN batches earlier USING (trader_id)
WHERE earlier.batch_id <= latest.batch_id AND NOT EXISTS (
    SELECT 1 FROM batches quiet
    WHERE quiet.trader_id = latest.trader_id AND quiet.serious = 0
        AND quiet.batch_id BETWEEN earlier.batch_id AND latest.batch_id
)
GROUP BY trader_id, latest.batch_id
HAVING streak_length >= 3
