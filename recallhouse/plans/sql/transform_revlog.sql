-- uses: review_versions
SELECT * EXCLUDE (seq, batch_date) FROM review_versions WHERE seq IS NULL
