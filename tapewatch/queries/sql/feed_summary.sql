SELECT count(*) AS total_count, count(*) FILTER (is_suspicious) AS suspicious_count,
    total_count - suspicious_count AS normal_count
FROM trade_feed
