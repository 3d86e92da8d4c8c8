SELECT batch_id, started_at, count(record_id) AS received, count(is_flagged) AS total_trades,
    count(*) FILTER (is_flagged) AS flagged_count, count(*) FILTER (NOT is_flagged) AS clean_count
FROM trade_feed
LEFT JOIN (SELECT record_id, is_flagged FROM scored_feed) USING (record_id)
FULL JOIN runs USING (batch_id)
GROUP BY ALL
