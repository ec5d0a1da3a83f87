-- uses: note_reviews, note_terms
WITH terms AS (
    SELECT language, term, count(*) AS answers, count(DISTINCT collection_id) AS learners,
           count(*) FILTER (ease = 1) AS failures, failures / answers AS failure_rate
    FROM note_reviews JOIN note_terms USING (collection_id, note_id)
    WHERE ease BETWEEN 1 AND 4 GROUP BY language, term HAVING answers >= 20
)
SELECT language,
    (row_number() OVER (
        PARTITION BY language ORDER BY failure_rate DESC, answers DESC, term))::INTEGER AS place,
    * EXCLUDE (language)
FROM terms QUALIFY place <= 50
