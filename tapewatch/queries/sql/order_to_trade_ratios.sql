SELECT *, (order_count + amend_count + cancel_count) / greatest(fill_count, 1) AS order_to_trade_ratio,
    order_to_trade_ratio >= 10 AS is_excessive
FROM (
    SELECT trader_id, stock_symbol, happened_at::DATE AS event_date,
        count(*) FILTER (opens) AS order_count, sum(amends)::BIGINT AS amend_count,
        count(*) FILTER (status = 'CANCELLED') AS cancel_count, sum(fills)::BIGINT AS fill_count,
        sum(if(status = 'CANCELLED', quantity - filled_quantity, 0))::BIGINT AS cancelled_quantity
    FROM (
        SELECT *, lag(step) OVER life IS NULL AS opens,
            amend_count - lag(amend_count, 1, 0) OVER life AS amends, fill_count - lag(fill_count, 1, 0) OVER life AS fills
        FROM order_states
        WINDOW life AS (PARTITION BY order_id ORDER BY step)
    )
    GROUP BY ALL
)
