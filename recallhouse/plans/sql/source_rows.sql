-- The key and cursor value of every row in the full copies.
SELECT collection_id, 'revlog' AS table_name, id, id AS cursor_value FROM revlog
UNION ALL SELECT collection_id, 'cards', id, mod FROM cards
UNION ALL SELECT collection_id, 'notes', id, mod FROM notes
