-- The raw reviews after all runs of the daily load.
-- uses: review_versions, loaded_rows
SELECT v.* EXCLUDE (seq, batch_date)
FROM review_versions v JOIN loaded_rows l USING (collection_id, id)
WHERE table_name = 'revlog' AND v.seq IS NOT DISTINCT FROM l.seq
