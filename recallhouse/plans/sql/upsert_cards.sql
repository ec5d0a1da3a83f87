-- uses: card_versions
SELECT * EXCLUDE (seq, batch_date) FROM card_versions
QUALIFY row_number() OVER (PARTITION BY collection_id, id ORDER BY seq DESC NULLS LAST) = 1
