-- uses: source_rows, note_reviews
WITH findings AS (
    SELECT collection_id, 'row' AS kind FROM source_rows
    UNION ALL SELECT r.collection_id, CASE WHEN c.id IS NULL THEN 'review without card'
                                           WHEN n.id IS NULL THEN 'review without note'
                                           ELSE 'review reported' END
    FROM revlog r
    LEFT JOIN cards c ON c.collection_id = r.collection_id AND c.id = r.cid
    LEFT JOIN notes n ON n.collection_id = c.collection_id AND n.id = c.nid
    UNION ALL SELECT collection_id, 'card without note'
    FROM cards c ANTI JOIN notes n ON n.collection_id = c.collection_id AND n.id = c.nid
    UNION ALL SELECT collection_id, 'note without card'
    FROM notes n ANTI JOIN cards c ON n.collection_id = c.collection_id AND n.id = c.nid
    UNION ALL SELECT collection_id, 'note without review'
    FROM notes n ANTI JOIN note_reviews r ON n.collection_id = r.collection_id AND n.id = r.note_id
)
SELECT collection_id, count(*) FILTER (kind LIKE 'review %') AS reviews,
       count(*) FILTER (kind = 'review without card') AS reviews_without_card,
       count(*) FILTER (kind = 'review without note') AS reviews_without_note,
       count(*) FILTER (kind = 'review reported') AS reported_reviews,
       count(*) FILTER (kind = 'card without note') AS cards_without_note,
       count(*) FILTER (kind = 'note without card') AS notes_without_card,
       count(*) FILTER (kind = 'note without review') AS notes_without_review
FROM findings GROUP BY ALL
