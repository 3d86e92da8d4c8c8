WITH verdicts AS (
    SELECT 'WASH_TRADE' AS pattern, record_id IN (FROM wash_legs) AS detected,
        suspicious_type IS NOT DISTINCT FROM 'WASH_TRADE' AS labelled
    FROM timed_feed
    UNION ALL
    SELECT 'SPOOFING', record_id IN (SELECT large_record_id FROM spoofs),
        suspicious_type IS NOT DISTINCT FROM 'SPOOFING'
    FROM timed_feed
)
SELECT pattern, count(*) FILTER (detected AND labelled) AS both_count,
    count(*) FILTER (detected AND NOT labelled) AS detected_only,
    count(*) FILTER (NOT detected AND labelled) AS labelled_only,
    count(*) FILTER (NOT detected AND NOT labelled) AS neither_count
FROM unnest(['WASH_TRADE', 'SPOOFING']) patterns (pattern) LEFT JOIN verdicts USING (pattern)
GROUP BY pattern
