-- Every row that a run of the daily load sees, with the cursor that it meets.
-- uses: source_rows
WITH deliveries AS (
    SELECT collection_id, 'revlog' AS table_name, id, id AS cursor_value, seq, batch_date
    FROM revlog_feed
    UNION ALL SELECT collection_id, 'cards', id, mod, seq, batch_date FROM cards_feed
    UNION ALL SELECT collection_id, 'notes', id, mod, seq, batch_date FROM notes_feed
), runs AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_date NULLS FIRST) AS run
    FROM (FROM source_rows UNION ALL BY NAME FROM deliveries)
    QUALIFY row_number() OVER (
        PARTITION BY table_name, batch_date, collection_id, id ORDER BY seq DESC) = 1
)
SELECT *, greatest(0, max(cursor_value) OVER (
    PARTITION BY table_name, collection_id ORDER BY run
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS last_processed
FROM runs
