-- uses: note_reviews
WITH pairs AS (
    SELECT *, lag(id) OVER note AS last_id, lag(cid) OVER note AS last_card
    FROM note_reviews WHERE note_id IS NOT NULL
    WINDOW note AS (PARTITION BY collection_id, note_id ORDER BY id)
)
SELECT collection_id, if(cid = last_card, 'same', 'sibling') AS previous_card,
       epoch_ms(id)::DATE = epoch_ms(last_id)::DATE AS same_day, count(*) AS answers,
       avg((ease > 1)::INTEGER) AS pass_rate, avg(time) / 1000 AS mean_seconds
FROM pairs WHERE last_id IS NOT NULL AND ease BETWEEN 1 AND 4 GROUP BY ALL
