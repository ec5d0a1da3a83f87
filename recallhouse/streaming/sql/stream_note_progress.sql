-- uses: note_reviews
SELECT collection_id, note_id, count(*) AS reviews, count(*) FILTER (ease = 1) AS failures,
       min(id) AS first_review_id, max(id) AS last_review_id,
       first(ease ORDER BY id) AS first_ease, last(ease ORDER BY id) AS last_ease
FROM note_reviews WHERE note_id IS NOT NULL GROUP BY ALL
