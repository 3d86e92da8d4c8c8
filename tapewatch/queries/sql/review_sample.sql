SELECT record_id, batch_id, risk_level, trade_id, count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 25) AS sample_weight
FROM scored_feed
WINDOW stratum AS (PARTITION BY batch_id, risk_level)
QUALIFY row_number() OVER (stratum ORDER BY md5('42:' || record_id), record_id) <= 25
