SELECT topic_partition, batch_id, msg_offset,
    lag(batch_id) OVER in_log AS previous_batch_id, lag(msg_offset) OVER in_log AS previous_offset,
    if(msg_offset > previous_offset, 'gap', 'reset') AS kind,
    CASE WHEN kind = 'gap' THEN msg_offset - previous_offset - 1 END AS missing_messages
FROM trade_messages
WINDOW in_log AS (PARTITION BY topic_partition ORDER BY batch_id, msg_offset)
QUALIFY msg_offset <> previous_offset + 1
