-- The staging table over the full copies, after upserting the feeds, and after the daily load.
-- uses: transform_revlog, upsert_revlog, loaded_reviews
-- uses: transform_cards, upsert_cards, loaded_cards
-- uses: transform_notes, upsert_notes, loaded_notes
WITH raw_reviews AS (
    SELECT 'copied' AS edition, * FROM transform_revlog
    UNION ALL SELECT 'upserted', * FROM upsert_revlog
    UNION ALL SELECT 'loaded', * FROM loaded_reviews
), raw_cards AS (
    SELECT 'copied' AS edition, collection_id, id AS card_id, note_id FROM transform_cards
    UNION ALL SELECT 'upserted', collection_id, id, note_id FROM upsert_cards
    UNION ALL SELECT 'loaded', collection_id, id, note_id FROM loaded_cards
), raw_notes AS (
    SELECT 'copied' AS edition, collection_id, id AS note_id, word, language FROM transform_notes
    UNION ALL SELECT 'upserted', collection_id, id, word, language FROM upsert_notes
    UNION ALL SELECT 'loaded', collection_id, id, word, language FROM loaded_notes
), card_notes AS (
    SELECT * FROM raw_cards JOIN raw_notes USING (edition, collection_id, note_id)
)
SELECT edition, collection_id, id AS review_id, ease, ivl, time, type, review_date,
       note_id, word, language
FROM raw_reviews LEFT JOIN card_notes USING (edition, collection_id, card_id)
