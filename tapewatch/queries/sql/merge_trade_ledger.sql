SELECT trade_id, trader_id, stock_symbol, quantity, price, batch_id AS last_batch_id, record_id AS last_record_id,
    count(*) OVER (PARTITION BY trade_id) AS times_seen
FROM (SELECT * FROM valid_history UNION ALL BY NAME SELECT * FROM valid_feed)
QUALIFY row_number() OVER (
    PARTITION BY trade_id
    ORDER BY batch_id DESC NULLS LAST, record_id DESC, ingested_at DESC,
        quantity DESC, price DESC, trader_id DESC, stock_symbol DESC
) = 1
