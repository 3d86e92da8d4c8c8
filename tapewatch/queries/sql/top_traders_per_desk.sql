SELECT trader_desk,
    row_number() OVER (PARTITION BY trader_desk ORDER BY sum(risk_score) DESC, trader_id)::INT AS desk_rank,
    trader_id, sum(risk_score)::BIGINT AS risk_points, count(*) FILTER (is_flagged) AS flagged_count,
    count(*) AS trade_count
FROM scored_feed
GROUP BY trader_desk, trader_id
HAVING risk_points > 0
QUALIFY desk_rank <= 10
