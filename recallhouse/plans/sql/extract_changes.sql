-- uses: transform_revlog, transform_cards, transform_notes
WITH converted AS (
    SELECT collection_id, 'revlog' AS table_name, id, id AS cursor_value, card_id AS parent_id,
           ivl AS interval_seconds, NULL::VARCHAR AS word, NULL::VARCHAR AS language
    FROM transform_revlog
    UNION ALL SELECT collection_id, 'cards', id, modif_date, note_id, "interval", NULL, NULL
    FROM transform_cards
    UNION ALL SELECT collection_id, 'notes', id, modif_date, NULL, NULL, word, language
    FROM transform_notes
)
SELECT converted.* FROM converted LEFT JOIN high_watermarks USING (collection_id, table_name)
WHERE cursor_value > coalesce(last_processed, 0)
