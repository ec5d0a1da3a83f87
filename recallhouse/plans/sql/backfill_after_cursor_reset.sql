-- uses: review_versions, loaded_reviews
WITH present AS (
    SELECT * EXCLUDE (seq, batch_date) FROM review_versions WHERE id > 0
    QUALIFY row_number() OVER (
        PARTITION BY collection_id, id ORDER BY batch_date DESC NULLS LAST, seq DESC) = 1
)
SELECT altered.*, if(stored.id IS NULL, 'inserted', 'updated') AS change
FROM (FROM present EXCEPT FROM loaded_reviews) altered
LEFT JOIN loaded_reviews stored USING (collection_id, id)
