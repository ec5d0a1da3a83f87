-- The raw cards after all runs of the daily load.
-- uses: card_versions, loaded_rows
SELECT v.* EXCLUDE (seq, batch_date)
FROM card_versions v JOIN loaded_rows l USING (collection_id, id)
WHERE table_name = 'cards' AND v.seq IS NOT DISTINCT FROM l.seq
