-- uses: note_reviews, note_terms
SELECT language, term, count(*) AS reviews,
       (sum(count(*)) OVER (PARTITION BY language))::BIGINT AS language_reviews
FROM note_reviews JOIN note_terms USING (collection_id, note_id)
GROUP BY language, term QUALIFY reviews * 500 >= language_reviews
