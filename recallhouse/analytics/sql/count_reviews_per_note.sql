-- uses: note_reviews
SELECT collection_id, note_id, count(*) AS total_reviews FROM note_reviews GROUP BY ALL
