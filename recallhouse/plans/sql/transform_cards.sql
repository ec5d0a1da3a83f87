-- uses: card_versions
SELECT * EXCLUDE (seq, batch_date) FROM card_versions WHERE seq IS NULL
