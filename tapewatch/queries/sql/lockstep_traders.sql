WITH slots AS (
    SELECT *, count(*) OVER (PARTITION BY trader_id) AS size
    FROM (SELECT DISTINCT trader_id, stock_symbol, date_trunc('minute', trade_timestamp) AS start FROM timed_feed)
    QUALIFY size >= 10
)
SELECT a.trader_id AS trader_a, b.trader_id AS trader_b, count(*) AS shared_slots,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM slots a JOIN slots b USING (stock_symbol, start)
WHERE a.trader_id < b.trader_id
GROUP BY a.trader_id, b.trader_id, a.size, b.size
HAVING similarity >= 0.1
