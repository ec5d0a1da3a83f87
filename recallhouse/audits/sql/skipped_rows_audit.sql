-- uses: offered_rows
SELECT table_name, seq, batch_date, collection_id, id, cursor_value, last_processed,
    CASE WHEN cursor_value IS NULL THEN 'no_cursor'
         WHEN cursor_value = last_processed THEN 'at_cursor' ELSE 'late' END AS reason,
    run > min(run) OVER (PARTITION BY table_name, collection_id, id) AS key_seen
FROM offered_rows
QUALIFY seq IS NOT NULL AND (cursor_value IS NULL OR cursor_value <= last_processed)
