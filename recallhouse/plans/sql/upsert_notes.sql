-- uses: note_versions
SELECT * EXCLUDE (seq, batch_date) FROM note_versions
QUALIFY row_number() OVER (PARTITION BY collection_id, id ORDER BY seq DESC NULLS LAST) = 1
