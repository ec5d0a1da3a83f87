-- uses: note_terms, count_reviews_per_note
SELECT collection_id, note_id, language, term, count(*) OVER same AS group_size,
       coalesce(total_reviews, 0) AS reviews,
       first(note_id) OVER (same ORDER BY coalesce(total_reviews, 0) DESC, note_id) AS keep_note_id
FROM note_terms LEFT JOIN count_reviews_per_note USING (collection_id, note_id)
WINDOW same AS (PARTITION BY collection_id, language, term)
QUALIFY group_size > 1
