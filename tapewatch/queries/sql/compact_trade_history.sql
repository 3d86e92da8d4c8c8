SELECT make_timestamp(epoch_us(ingestion_timestamp))::DATE AS ingestion_date, sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM (SELECT *, count(*) AS copies FROM trade_history GROUP BY ALL)
GROUP BY ingestion_date
