-- The raw notes after all runs of the daily load.
-- uses: note_versions, loaded_rows
SELECT v.* EXCLUDE (seq, batch_date)
FROM note_versions v JOIN loaded_rows l USING (collection_id, id)
WHERE table_name = 'notes' AND v.seq IS NOT DISTINCT FROM l.seq
