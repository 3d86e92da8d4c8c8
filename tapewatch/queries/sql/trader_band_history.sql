WITH rates AS (
    SELECT DISTINCT trader_id, trader_desk, ingested_at AS valid_from,
        floor(count(*) FILTER (is_suspicious) OVER so_far * 10000 / count(*) OVER so_far + 0.5) / 100 AS rate
    FROM staged_history
    WINDOW so_far AS (PARTITION BY trader_id, trader_desk ORDER BY ingested_at)
),
changes AS (
    SELECT *
    FROM rates JOIN trader_bands ON rate >= from_pct AND rate < below_pct
    QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY trader_id, trader_desk ORDER BY valid_from)
)
SELECT trader_id, trader_desk, valid_from,
    lead(valid_from) OVER (PARTITION BY trader_id, trader_desk ORDER BY valid_from) AS valid_to,
    label AS trader_risk_label, rate AS opening_rate_pct
FROM changes
