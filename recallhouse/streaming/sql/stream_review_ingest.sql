-- uses: review_versions
SELECT * EXCLUDE (seq, batch_date) FROM review_versions WHERE seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection_id, id ORDER BY seq DESC) = 1
