WITH RECURSIVE passes AS (
    SELECT record_id, batch_id, trader_id, quantity, 1 AS found_in_round,
        avg(quantity) OVER own AS baseline_quantity, max(quantity) OVER own AS largest
    FROM valid_feed
    WINDOW own AS (PARTITION BY batch_id, trader_id)
    UNION ALL
    SELECT record_id, batch_id, trader_id, quantity, found_in_round + 1,
        avg(quantity) OVER remaining, max(quantity) OVER remaining
    FROM passes
    WHERE quantity / baseline_quantity < 5 AND largest / baseline_quantity >= 5
    WINDOW remaining AS (PARTITION BY batch_id, trader_id)
)
SELECT * EXCLUDE (largest) FROM passes WHERE quantity / baseline_quantity >= 5
