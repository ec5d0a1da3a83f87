-- uses: note_reviews
WITH pairs AS (
    SELECT collection_id, ease AS to_ease,
           lag(ease) OVER (PARTITION BY collection_id, note_id ORDER BY id) AS from_ease
    FROM note_reviews WHERE note_id IS NOT NULL
)
SELECT collection_id, from_ease, to_ease, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY collection_id, from_ease) AS probability
FROM pairs WHERE from_ease IS NOT NULL AND to_ease IS NOT NULL
GROUP BY collection_id, from_ease, to_ease
