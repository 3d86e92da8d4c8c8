WITH lots AS (
    SELECT trader_id, stock_symbol, order_type, price,
        sum(quantity) OVER (side ORDER BY micros, record_id) AS last_share,
        last_share - quantity AS shares_before, sum(quantity) OVER side AS total
    FROM timed_feed
    WINDOW side AS (PARTITION BY trader_id, stock_symbol, order_type)
),
pieces AS (
    SELECT trader_id, stock_symbol, b.price AS buy_price, s.price AS sell_price, b.total - s.total AS position,
        least(b.last_share, s.last_share) - greatest(b.shares_before, s.shares_before) AS shares
    FROM lots b JOIN lots s USING (trader_id, stock_symbol)
    WHERE b.order_type = 'BUY' AND s.order_type = 'SELL' AND shares > 0
)
SELECT trader_id, stock_symbol, sum(shares)::BIGINT AS matched_quantity,
    round(fsum(shares * buy_price), 2) AS cost, round(fsum(shares * sell_price), 2) AS proceeds,
    round(fsum(shares * (sell_price - buy_price)), 2) + 0 AS profit, any_value(position)::BIGINT AS open_position
FROM pieces
GROUP BY trader_id, stock_symbol
