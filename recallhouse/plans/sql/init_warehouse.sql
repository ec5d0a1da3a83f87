-- uses: collection_tables
SELECT * FROM high_watermarks
UNION ALL SELECT collection_id, table_name, 0
FROM collection_tables ANTI JOIN high_watermarks USING (collection_id, table_name)
