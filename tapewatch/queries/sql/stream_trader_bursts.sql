SELECT trader_id, time_bucket(INTERVAL 30 SECOND, trade_timestamp) - to_seconds(earlier) AS window_start,
    count(*) AS trade_count, sum(quantity)::BIGINT AS total_quantity,
    count(*) FILTER (order_type = 'BUY') AS buy_count, count(*) FILTER (order_type = 'SELL') AS sell_count
FROM (SELECT *, unnest([0, 30]) AS earlier FROM timed_feed)
GROUP BY trader_id, window_start
HAVING trade_count >= 10
