WITH transfers AS (
    SELECT DISTINCT stock_symbol, quantity, seller, buyer, sold_at FROM opposite_trades WHERE buyer <> seller
)
SELECT stock_symbol, quantity, ab.seller AS trader_a, bc.seller AS trader_b, ca.seller AS trader_c,
    ab.sold_at AS started_at, min(ca.sold_at) AS closed_at
FROM transfers ab JOIN transfers bc USING (stock_symbol, quantity) JOIN transfers ca USING (stock_symbol, quantity)
WHERE ab.buyer = bc.seller AND bc.buyer = ca.seller AND ca.buyer = ab.seller
    AND ab.sold_at < bc.sold_at AND bc.sold_at < ca.sold_at AND ca.sold_at <= ab.sold_at + INTERVAL 2 HOUR
GROUP BY ALL
