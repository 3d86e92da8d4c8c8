WITH RECURSIVE valid_feed AS (
    SELECT * REPLACE (upper(stock_symbol) AS stock_symbol, upper(order_type) AS order_type)
    FROM trade_feed
    WHERE trade_id IS NOT NULL AND trader_id IS NOT NULL AND stock_symbol IS NOT NULL
        AND quantity > 0 AND price > 0 AND isfinite(price)
),
staged_history AS (
    SELECT * REPLACE (upper(stock_symbol) AS stock_symbol, upper(order_type) AS order_type),
        order_type AS stored_side, make_timestamp(epoch_us(ingestion_timestamp)) AS ingested_at
    FROM trade_history
    WHERE trade_id IS NOT NULL AND trader_id IS NOT NULL AND quantity > 0 AND price > 0 AND isfinite(price)
),
valid_history AS (
    SELECT * FROM staged_history WHERE stock_symbol IS NOT NULL
),
runs AS (
    SELECT batch_id, make_timestamp(epoch_us(started_at)) AS started_at FROM ingest_runs
),
message_objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS doc
    FROM (SELECT *, try(decode(msg_value)) AS text FROM trade_messages)
),
message_texts AS (
    SELECT *, map_from_entries([
        (field, if(json_type(doc, field) IN ('OBJECT', 'ARRAY', 'BOOLEAN'), NULL, doc ->> field))
        FOR field IN ['trade_id', 'trader_id', 'trader_desk', 'stock_symbol', 'exchange', 'order_type', 'timestamp',
            'suspicious_type']
    ]) AS texts
    FROM message_objects
),
decoded_messages AS (
    SELECT batch_id, topic_partition, msg_offset,
        texts['trade_id'] AS trade_id, texts['trader_id'] AS trader_id, texts['trader_desk'] AS trader_desk,
        texts['stock_symbol'] AS stock_symbol, texts['exchange'] AS exchange, texts['order_type'] AS order_type,
        CASE WHEN json_type(doc, 'quantity') LIKE '%BIGINT' THEN try_cast(doc ->> 'quantity' AS INT) END AS quantity,
        CASE WHEN json_type(doc, 'price') <> 'VARCHAR' THEN try_cast(doc ->> 'price' AS DOUBLE) END AS price,
        CASE WHEN json_type(doc, 'trade_value') <> 'VARCHAR'
            THEN try_cast(doc ->> 'trade_value' AS DOUBLE) END AS trade_value,
        texts['timestamp'] AS timestamp,
        CASE WHEN json_type(doc, 'is_suspicious') = 'BOOLEAN'
            THEN (doc ->> 'is_suspicious') = 'true' END AS is_suspicious,
        texts['suspicious_type'] AS suspicious_type
    FROM message_texts
),
valid_messages AS (
    SELECT * REPLACE (upper(stock_symbol) AS stock_symbol, upper(order_type) AS order_type)
    FROM decoded_messages
    WHERE trade_id IS NOT NULL AND trader_id IS NOT NULL AND stock_symbol IS NOT NULL
        AND quantity > 0 AND price > 0 AND isfinite(price)
),
-- The valid trades of either source with their time, baselines, rules and score.
measured AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(trim(timestamp, ' '),
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(regexp_replace(trim(timestamp, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                - coalesce(try_cast(ltrim(regexp_extract(timestamp, '([+-]\d\d:\d\d) *$', 1), '+') || ':00'
                    AS INTERVAL), INTERVAL 0 SECOND)
        END AS trade_timestamp,
        avg(quantity) OVER (PARTITION BY source, batch_id, trader_id) AS avg_trader_quantity,
        count(*) OVER (PARTITION BY source, batch_id, trader_id) AS trader_trade_count,
        avg(price) OVER (PARTITION BY source, batch_id, stock_symbol) AS avg_stock_price
    FROM (
        SELECT 'feed' AS source, * FROM valid_feed
        UNION ALL BY NAME
        SELECT 'messages' AS source, * FROM valid_messages
    )
),
scored AS NOT MATERIALIZED (
    SELECT *, epoch_us(trade_timestamp) AS micros, trade_timestamp::DATE AS trade_date,
        quantity / avg_trader_quantity AS volume_spike_ratio,
        abs((price - avg_stock_price) / avg_stock_price * 100) AS deviation,
        if(deviation < 1e-9, 0, deviation) AS price_deviation_pct,
        volume_spike_ratio >= 5 AS rule_volume_spike,
        quantity >= 50000 AS rule_spoofing,
        deviation >= 20 AS rule_price_deviation,
        is_suspicious IS TRUE AS rule_upstream_label,
        rule_volume_spike OR rule_spoofing OR rule_price_deviation AS any_data_rule,
        rule_volume_spike::INT + rule_spoofing::INT + rule_price_deviation::INT + rule_upstream_label::INT
            AS risk_score,
        risk_score >= 1 AS is_flagged,
        ['CLEAN', 'LOW', 'MEDIUM', 'HIGH', 'HIGH'][risk_score + 1] AS risk_level
    FROM measured
),
scored_feed AS (SELECT * FROM scored WHERE source = 'feed'),
scored_messages AS (SELECT * FROM scored WHERE source = 'messages'),
timed_feed AS (SELECT * FROM scored_feed WHERE trade_timestamp IS NOT NULL),
-- Every BUY and SELL of one lot within a minute: a wash pair if by one trader, else a match.
opposite_trades AS (
    SELECT b.record_id AS buy_record_id, s.record_id AS sell_record_id,
        b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id, b.trader_id AS buyer, s.trader_id AS seller,
        stock_symbol, quantity, price, s.micros - b.micros AS gap_micros, s.trade_timestamp AS sold_at,
        greatest(b.batch_id, s.batch_id) AS detected_batch_id
    FROM timed_feed b JOIN timed_feed s USING (stock_symbol, quantity, price)
    WHERE b.order_type = 'BUY' AND s.order_type = 'SELL' AND abs(s.micros - b.micros) <= 60000000
),
wash_legs AS (
    SELECT DISTINCT unnest([buy_record_id, sell_record_id]) AS record_id FROM opposite_trades WHERE buyer = seller
),
spoofs AS (
    SELECT record_id AS large_record_id, lead(record_id) OVER own AS small_record_id,
        trade_id AS large_trade_id, lead(trade_id) OVER own AS small_trade_id, trader_id, stock_symbol,
        quantity AS large_quantity, lead(quantity) OVER own AS small_quantity,
        lead(micros) OVER own - micros AS gap_micros
    FROM timed_feed
    WINDOW own AS (PARTITION BY trader_id, stock_symbol ORDER BY micros, record_id)
    QUALIFY large_quantity >= 50000 AND small_quantity <= 1000 AND gap_micros <= 60000000
),
decisions AS (
    SELECT * REPLACE (upper(outcome) AS outcome, make_timestamp(epoch_us(decided_at)) AS decided_at)
    FROM alert_decisions
    WHERE decided_at IS NOT NULL AND upper(outcome) IN ('CONFIRMED', 'DISMISSED', 'REOPENED')
),
standard_events AS (
    SELECT * EXCLUDE (event_time)
        REPLACE (upper(event_type) AS event_type, upper(stock_symbol) AS stock_symbol, upper(side) AS side),
        make_timestamp(epoch_us(event_time)) AS happened_at
    FROM order_events
),
usable_events AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY happened_at, event_type <> 'NEW', first_id) AS step
    FROM (SELECT * EXCLUDE (event_id), min(event_id) AS first_id FROM standard_events GROUP BY ALL)
    WHERE order_id IS NOT NULL AND happened_at IS NOT NULL AND event_type IN ('NEW', 'AMEND', 'FILL', 'CANCEL')
        AND (event_type = 'CANCEL' OR quantity > 0 AND price > 0 AND isfinite(price))
        AND (event_type <> 'NEW' OR trader_id IS NOT NULL AND stock_symbol IS NOT NULL AND side IN ('BUY', 'SELL'))
),
-- Each order after each of its events, one by one from its first NEW until it closes.
order_states AS (
    (
        SELECT order_id, step, happened_at, happened_at AS placed_at, trader_id, stock_symbol, side, quantity, price,
            0::BIGINT AS amend_count, 0::BIGINT AS fill_count, 0::BIGINT AS filled_quantity, 0::DOUBLE AS fill_value,
            'OPEN' AS status
        FROM usable_events
        WHERE event_type = 'NEW'
        QUALIFY step = min(step) OVER (PARTITION BY order_id)
    )
    UNION ALL
    SELECT o.order_id, e.step, e.happened_at, placed_at, o.trader_id, o.stock_symbol, o.side,
        if(event_type = 'AMEND', e.quantity, o.quantity) AS total, if(event_type = 'AMEND', e.price, o.price),
        amend_count + (event_type = 'AMEND')::INT, fill_count + (event_type = 'FILL')::INT,
        filled_quantity + if(event_type = 'FILL', e.quantity, 0) AS filled,
        fill_value + if(event_type = 'FILL', e.quantity * e.price, 0),
        CASE WHEN event_type = 'CANCEL' THEN 'CANCELLED' WHEN filled >= total THEN 'FILLED' ELSE 'OPEN' END
    FROM order_states o JOIN usable_events e ON e.order_id = o.order_id AND e.step = o.step + 1
    WHERE status = 'OPEN'
),
trader_bands (label, from_pct, below_pct) AS (
    VALUES ('HIGH RISK', 20, 101), ('MEDIUM RISK', 10, 20), ('LOW RISK', 5, 10), ('CLEAN', 0, 5)
)
