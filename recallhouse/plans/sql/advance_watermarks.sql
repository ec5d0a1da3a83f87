-- uses: source_rows
WITH wanted AS (
    SELECT collection_id, unnest(['revlog', 'cards', 'notes']) AS table_name
    FROM (SELECT collection_id FROM source_rows UNION SELECT collection_id FROM high_watermarks)
), highest AS (
    SELECT collection_id, table_name, max(cursor_value) AS table_max FROM source_rows GROUP BY ALL
)
SELECT collection_id, table_name, coalesce(stored.last_processed, 0) AS previous, table_max,
       greatest(previous, coalesce(table_max, 0)) AS last_processed
FROM wanted LEFT JOIN highest USING (collection_id, table_name)
LEFT JOIN high_watermarks stored USING (collection_id, table_name)
