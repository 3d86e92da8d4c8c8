SELECT * EXCLUDE (topic_partition, msg_offset) RENAME (started_at AS ingestion_timestamp)
FROM valid_messages LEFT JOIN runs USING (batch_id)
