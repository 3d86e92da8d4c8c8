SELECT *,
    sum(bought - sold) OVER (PARTITION BY trader_id, stock_symbol ORDER BY trade_date)::BIGINT AS closing_position
FROM (
    SELECT trader_id, stock_symbol, trade_date,
        sum(if(order_type = 'BUY', quantity, 0))::BIGINT AS bought,
        sum(if(order_type = 'SELL', quantity, 0))::BIGINT AS sold,
        round(fsum(if(order_type = 'BUY', quantity, -quantity) * price), 2) + 0 AS net_value
    FROM timed_feed
    WHERE order_type IN ('BUY', 'SELL')
    GROUP BY ALL
)
