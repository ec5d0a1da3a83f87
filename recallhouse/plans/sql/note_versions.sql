-- Every note of the full copy (without seq) and of the feed, in the raw table's columns.
-- uses: text_matches
SELECT seq, batch_date, collection_id, id, mod AS modif_date,
       coalesce(word, 'NULL') AS word, coalesce(language, 'NULL') AS language
FROM (FROM notes UNION BY NAME FROM notes_feed) LEFT JOIN text_matches USING (flds)
