SELECT volume_limit, size_limit, price_limit, count(*) FILTER (alerts) AS alert_count,
    count(*) FILTER (alerts AND is_suspicious) AS caught_count,
    count(*) FILTER (alerts AND NOT is_suspicious) AS false_count,
    count(*) FILTER (NOT alerts AND is_suspicious) AS missed_count
FROM (
    SELECT *, volume_spike_ratio >= volume_limit OR quantity >= size_limit OR deviation >= price_limit AS alerts
    FROM (
        FROM unnest([3, 5, 8, 10]) v (volume_limit), unnest([10000, 30000, 50000, 100000]) s (size_limit),
            unnest([10, 15, 20, 30]) p (price_limit)
    )
    LEFT JOIN scored_feed ON true
)
GROUP BY volume_limit, size_limit, price_limit
