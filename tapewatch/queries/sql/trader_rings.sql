WITH RECURSIVE links AS (
    SELECT trader_id, partner
    FROM (
        SELECT unnest([buyer, seller]) AS trader_id, unnest([seller, buyer]) AS partner
        FROM opposite_trades
        WHERE buyer <> seller
    )
    GROUP BY trader_id, partner
    HAVING count(*) >= 3
),
reachable AS (
    SELECT trader_id, trader_id AS other FROM links
    UNION
    SELECT r.trader_id, l.partner FROM reachable r JOIN links l ON l.trader_id = r.other
)
SELECT trader_id, min(other) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM links WHERE links.trader_id = reachable.trader_id) AS partner_count
FROM reachable
GROUP BY trader_id
