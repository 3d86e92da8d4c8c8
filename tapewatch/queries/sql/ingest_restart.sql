SELECT batch_id, count(*) AS raw_rows, count(*) AS cleaned_rows,
    count(*) FILTER (is_flagged) AS flagged_rows, count(*) FILTER (NOT is_flagged) AS clean_rows
FROM scored_messages
GROUP BY batch_id
