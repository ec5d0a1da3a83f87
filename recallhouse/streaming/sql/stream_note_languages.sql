-- uses: note_versions
SELECT * FROM note_versions WHERE seq IS NOT NULL
