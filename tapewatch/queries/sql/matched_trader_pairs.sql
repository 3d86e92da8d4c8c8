SELECT least(buyer, seller) AS trader_a, greatest(buyer, seller) AS trader_b, count(*) AS match_count,
    count(DISTINCT stock_symbol) AS symbol_count, sum(quantity)::BIGINT AS matched_quantity,
    min(sold_at) AS first_match_at, max(sold_at) AS last_match_at
FROM opposite_trades
WHERE buyer <> seller
GROUP BY trader_a, trader_b
HAVING match_count >= 3
