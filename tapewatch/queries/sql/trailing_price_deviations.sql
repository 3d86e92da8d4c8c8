SELECT *, abs((price - baseline_price) / baseline_price * 100) AS price_deviation_pct
FROM (
    SELECT record_id, stock_symbol, trade_timestamp, price, count(*) OVER past_hour AS baseline_trades,
        sum(quantity * price) OVER past_hour / sum(quantity) OVER past_hour AS baseline_price
    FROM timed_feed
    WINDOW past_hour AS (
        PARTITION BY stock_symbol ORDER BY micros RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
    )
)
WHERE price_deviation_pct >= 20
