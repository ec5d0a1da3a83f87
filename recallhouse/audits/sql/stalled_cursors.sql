-- uses: skipped_rows_audit, incremental_load
WITH losses AS (
    SELECT collection_id, min(batch_date) AS stalled_since, count(*) FILTER (NOT key_seen) AS lost
    FROM skipped_rows_audit
    WHERE table_name = 'revlog' AND epoch_ms(last_processed)::DATE > batch_date GROUP BY ALL
)
SELECT collection_id, stalled_since, epoch_ms(last_processed) AS stalled_until,
       coalesce(lost, 0) AS lost_reviews
FROM incremental_load LEFT JOIN losses USING (collection_id)
WHERE table_name = 'revlog' AND (stalled_since IS NOT NULL OR epoch_ms(last_processed)::DATE >
    (SELECT greatest(max(batch_date), DATE '2026-01-01') FROM revlog_feed))
