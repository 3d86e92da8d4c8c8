WITH resting AS (
    SELECT stock_symbol, side, price, quantity - filled_quantity AS shares, placed_at::DATE AS day,
        happened_at AS since, lead(happened_at, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY step) AS until
    FROM order_states
    QUALIFY status = 'OPEN'
),
books AS (
    SELECT i.stock_symbol, i.happened_at, side, price, shares,
        price = if(side = 'BUY', max(price) OVER one_side, min(price) OVER one_side) AS is_best
    FROM (SELECT DISTINCT stock_symbol, happened_at FROM order_states) i
    LEFT JOIN resting r ON r.stock_symbol = i.stock_symbol AND r.day = i.happened_at::DATE
        AND r.since <= i.happened_at AND i.happened_at < r.until
    WINDOW one_side AS (PARTITION BY i.stock_symbol, i.happened_at, side)
),
quotes AS (
    SELECT stock_symbol, happened_at AS event_time,
        max(price) FILTER (side = 'BUY') AS bid_price,
        sum(if(side = 'BUY' AND is_best, shares, 0))::BIGINT AS bid_quantity,
        sum(if(side = 'BUY', shares, 0))::BIGINT AS bid_depth,
        min(price) FILTER (side = 'SELL') AS ask_price,
        sum(if(side = 'SELL' AND is_best, shares, 0))::BIGINT AS ask_quantity,
        sum(if(side = 'SELL', shares, 0))::BIGINT AS ask_depth,
        [coalesce(bid_price, 0), bid_quantity, bid_depth, coalesce(ask_price, 0), ask_quantity, ask_depth] AS quote
    FROM books
    GROUP BY stock_symbol, happened_at
)
SELECT * EXCLUDE (quote)
FROM quotes
QUALIFY quote <> lag(quote, 1, [0, 0, 0, 0, 0, 0])
    OVER (PARTITION BY stock_symbol, event_time::DATE ORDER BY event_time)
