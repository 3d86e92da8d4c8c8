SELECT CASE grouping(trader_desk, venue) WHEN 0 THEN 'desk_exchange' WHEN 1 THEN 'desk' ELSE 'all' END AS grain,
    trader_desk, venue AS exchange, count(*) AS trade_count,
    count(*) FILTER (is_flagged) AS flagged_count, count(*) FILTER (risk_score >= 3) AS high_count,
    count(DISTINCT trader_id) FILTER (is_flagged) AS flagged_traders,
    sum(if(is_flagged, quantity * price, 0)) AS flagged_value
FROM (SELECT *, upper(exchange) AS venue FROM scored_feed)
GROUP BY ROLLUP (trader_desk, venue)
HAVING count(*) > 0
