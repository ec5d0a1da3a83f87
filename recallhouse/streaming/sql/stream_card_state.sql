-- uses: card_versions
SELECT * EXCLUDE (seq, batch_date), count(*) OVER card AS deliveries
FROM card_versions WHERE seq IS NOT NULL
WINDOW card AS (PARTITION BY collection_id, id)
QUALIFY row_number() OVER (card ORDER BY modif_date DESC NULLS LAST, seq DESC) = 1
