SELECT DISTINCT batch_id, count(*) OVER so_far AS total_count,
    count(*) FILTER (is_suspicious) OVER so_far AS suspicious_count, total_count - suspicious_count AS normal_count
FROM trade_feed
WINDOW so_far AS (ORDER BY batch_id)
