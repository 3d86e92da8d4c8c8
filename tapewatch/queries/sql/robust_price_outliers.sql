WITH centred AS (
    SELECT record_id, batch_id, stock_symbol, price, median(price) OVER market AS median_price
    FROM valid_feed
    WINDOW market AS (PARTITION BY batch_id, stock_symbol)
    QUALIFY count(*) OVER market >= 5
)
SELECT *, median(abs(price - median_price)) OVER (PARTITION BY batch_id, stock_symbol) AS median_gap,
    0.6745 * (price - median_price) / nullif(median_gap, 0) AS robust_z
FROM centred
QUALIFY abs(robust_z) >= 3.5
