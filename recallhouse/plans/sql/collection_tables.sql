-- Each collection of the full copies with each table name, in the order of loading.
-- uses: source_rows
SELECT collection_id, unnest(['revlog', 'cards', 'notes']) AS table_name, unnest([1, 2, 3]) AS step
FROM (SELECT DISTINCT collection_id FROM source_rows)
