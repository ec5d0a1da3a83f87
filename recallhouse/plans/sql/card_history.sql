-- uses: card_versions
WITH daily AS (
    SELECT *, (note_id, type, due, "interval", factor, reps, lapses, reps_left) AS state
    FROM card_versions
    QUALIFY row_number() OVER (PARTITION BY collection_id, id, batch_date ORDER BY seq DESC) = 1
), openings AS (
    SELECT * FROM daily
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY collection_id, id ORDER BY batch_date NULLS FIRST)
)
SELECT collection_id, id, (row_number() OVER card)::INTEGER AS version_no,
       batch_date AS valid_from, lead(batch_date) OVER card AS valid_to,
       note_id, type, due, "interval", factor, reps, lapses, reps_left
FROM openings WINDOW card AS (PARTITION BY collection_id, id ORDER BY batch_date NULLS FIRST)
