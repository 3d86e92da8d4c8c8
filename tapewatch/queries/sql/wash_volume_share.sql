SELECT stock_symbol, trade_date, sum(quantity)::BIGINT AS volume, count(*) FILTER (is_leg) AS wash_legs,
    sum(if(is_leg, quantity, 0))::BIGINT AS wash_volume, count(DISTINCT trader_id) FILTER (is_leg) AS wash_traders,
    wash_volume / volume AS wash_share
FROM (SELECT *, record_id IN (FROM wash_legs) AS is_leg FROM timed_feed)
GROUP BY stock_symbol, trade_date
