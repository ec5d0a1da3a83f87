-- uses: staged_reviews, note_terms
WITH known AS (
    SELECT collection_id, language, date_trunc('week', min(review_date))::DATE AS week_start
    FROM staged_reviews JOIN note_terms USING (collection_id, note_id, language)
    WHERE ivl >= 1814400 GROUP BY collection_id, language, term
)
SELECT collection_id, language, week_start, count(*) AS new_terms,
       (sum(count(*)) OVER (PARTITION BY collection_id, language ORDER BY week_start))::BIGINT
           AS known_terms
FROM known GROUP BY collection_id, language, week_start
