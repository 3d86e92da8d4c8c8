WITH drawn AS (
    SELECT *, ('0x' || md5('42:' || trade_id)[1:8])::BIGINT % 100 AS a,
        ('0x' || md5('42:' || trade_id)[9:16])::BIGINT AS b,
        CASE WHEN a < 90 THEN 'NONE' WHEN a < 95 THEN 'WASH_TRADE' ELSE 'SPOOFING' END AS scenario,
        CASE WHEN a < 90 THEN quantity WHEN a < 95 THEN 5000 + b % 15001 ELSE 50000 + b % 150001 END::INT AS shares
    FROM valid_feed
),
legs AS (
    SELECT *, 0 AS leg FROM drawn UNION ALL SELECT *, 1 FROM drawn WHERE scenario = 'WASH_TRADE'
),
judged AS (
    SELECT scenario, avg(price) OVER (PARTITION BY batch_id, stock_symbol) AS mean_price,
        shares / avg(shares) OVER (PARTITION BY batch_id, trader_id) >= 5 AS by_volume,
        shares >= 50000 AS by_size, abs((price - mean_price) / mean_price * 100) >= 20 AS by_price
    FROM legs
)
SELECT scenario, count(*) AS trade_count, count(*) FILTER (by_volume) AS volume_hits,
    count(*) FILTER (by_size) AS spoofing_hits, count(*) FILTER (by_price) AS price_hits,
    count(*) FILTER (by_volume OR by_size OR by_price) AS any_hits, any_hits / trade_count AS hit_rate
FROM judged
GROUP BY scenario
