WITH fills AS (
    SELECT * FROM standard_events
    WHERE event_type = 'FILL' AND happened_at IS NOT NULL AND trade_id IS NOT NULL AND trader_id IS NOT NULL
        AND stock_symbol IS NOT NULL AND quantity > 0 AND price > 0 AND isfinite(price)
),
last_reports AS (
    SELECT *, count(*) OVER (PARTITION BY trade_id) AS reports
    FROM scored_feed
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY batch_id DESC, record_id DESC) = 1
),
agreeing AS (
    SELECT trade_id FROM last_reports JOIN fills USING (trade_id, trader_id, stock_symbol, quantity, price)
    WHERE side IS NOT DISTINCT FROM order_type
)
SELECT trade_id,
    CASE WHEN reports IS NULL THEN 'unreported' WHEN fill_count IS NOT NULL THEN 'misreported'
        ELSE 'no_fill' END AS problem,
    coalesce(fill_count, 0) AS fill_rows, coalesce(reports, 0) AS report_rows,
    first_event_id, record_id AS last_record_id
FROM (SELECT trade_id, count(*) AS fill_count, min(event_id) AS first_event_id FROM fills GROUP BY trade_id)
FULL JOIN last_reports USING (trade_id)
WHERE trade_id NOT IN (FROM agreeing) AND (fill_count > 0 OR trade_date IN (SELECT happened_at::DATE FROM fills))
