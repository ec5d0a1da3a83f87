-- uses: staged_reviews
SELECT collection_id, note_id, word, language, count(*) AS reviews,
       count(*) FILTER (ease = 1 AND type IN (1, 3)) AS lapses,
       count(*) / sum(count(*)) OVER (PARTITION BY collection_id) AS share
FROM staged_reviews GROUP BY collection_id, note_id, word, language
QUALIFY note_id IS NOT NULL AND lapses >= 8
