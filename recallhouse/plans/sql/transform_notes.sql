-- uses: note_versions
SELECT * EXCLUDE (seq, batch_date) FROM note_versions WHERE seq IS NULL
