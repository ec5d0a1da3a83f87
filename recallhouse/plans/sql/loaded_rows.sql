-- Per key, the version that the daily load takes last.
-- uses: offered_rows
SELECT collection_id, table_name, id, cursor_value, seq FROM offered_rows
WHERE cursor_value > last_processed
QUALIFY row_number() OVER (PARTITION BY table_name, collection_id, id ORDER BY run DESC) = 1
