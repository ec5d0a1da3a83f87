-- Every source review with the note that it reaches, or null.
SELECT r.*, n.id AS note_id
FROM revlog r
LEFT JOIN cards c ON c.collection_id = r.collection_id AND c.id = r.cid
LEFT JOIN notes n ON n.collection_id = c.collection_id AND n.id = c.nid
