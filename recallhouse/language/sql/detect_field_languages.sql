-- uses: field_verdicts
SELECT collection_id, id AS note_id, position, detector, language, score
FROM notes JOIN field_verdicts USING (flds)
WHERE position < least(3, field_count) - 1
