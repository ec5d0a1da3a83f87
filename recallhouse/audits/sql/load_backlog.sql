-- uses: source_rows
WITH marked AS (
    SELECT collection_id, table_name, cursor_value, coalesce(last_processed, 0) AS last_processed
    FROM source_rows LEFT JOIN high_watermarks USING (collection_id, table_name)
)
SELECT collection_id, table_name, last_processed, count(*) AS source_rows,
       count(*) FILTER (cursor_value > last_processed) AS pending_rows,
       count(*) FILTER (cursor_value IS NULL) AS unloadable_rows,
       min(cursor_value) FILTER (cursor_value > last_processed) AS oldest_pending,
       max(cursor_value) FILTER (cursor_value > last_processed) AS newest_pending
FROM marked GROUP BY ALL
