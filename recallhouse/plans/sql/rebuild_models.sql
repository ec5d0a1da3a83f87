-- uses: transform_revlog, upsert_cards, upsert_notes
SELECT r.collection_id, r.id AS review_id, ease, ivl, time, r.type, review_date,
       n.id AS note_id, word, language
FROM transform_revlog r
LEFT JOIN upsert_cards c ON c.collection_id = r.collection_id AND c.id = r.card_id
LEFT JOIN upsert_notes n ON n.collection_id = c.collection_id AND n.id = c.note_id
