-- uses: loaded_rows
SELECT collection_id, table_name, count(*) AS stored_rows, count(seq) AS rows_from_feed,
       max(cursor_value) AS last_processed
FROM loaded_rows GROUP BY ALL
