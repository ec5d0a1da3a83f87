-- uses: transform_revlog, transform_cards, transform_notes
SELECT collection_id, 'revlog' AS table_name, id, 'ivl' AS column_name, ivl AS value_size
FROM transform_revlog WHERE ivl > 2147483647
UNION ALL SELECT collection_id, 'revlog', id, 'lastivl', lastivl
FROM transform_revlog WHERE lastivl > 2147483647
UNION ALL SELECT collection_id, 'cards', id, 'interval', "interval"
FROM transform_cards WHERE "interval" > 2147483647
UNION ALL SELECT collection_id, 'notes', id, 'word', length(rtrim(word, ' '))
FROM transform_notes WHERE length(rtrim(word, ' ')) > 255
