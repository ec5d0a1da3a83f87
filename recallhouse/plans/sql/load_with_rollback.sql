-- uses: source_rows, collection_tables, quarantine_oversized_rows
WITH batches AS (
    SELECT collection_id, table_name, count(DISTINCT id) AS size, max(cursor_value) AS highest,
           count(column_name) > 0 AS fails
    FROM source_rows LEFT JOIN quarantine_oversized_rows USING (collection_id, table_name, id)
    WHERE cursor_value > 0 GROUP BY ALL
), steps AS (
    SELECT *, min(step) FILTER (fails) OVER (PARTITION BY collection_id) AS stop
    FROM collection_tables LEFT JOIN batches USING (collection_id, table_name)
)
SELECT collection_id, table_name,
    CASE WHEN step = stop THEN 'failed' WHEN step > stop THEN 'skipped' ELSE 'loaded' END AS status,
    if(status = 'loaded', coalesce(size, 0), 0) AS stored_rows,
    if(status = 'loaded', coalesce(highest, 0), 0) AS last_processed
FROM steps
