-- uses: transform_cards, transform_notes
SELECT c.collection_id, coalesce(language, 'no_note') AS language,
    CASE WHEN type = 0 THEN 'new' WHEN type IN (1, 3) THEN 'learning'
         WHEN type = 2 AND "interval" >= 1814400 THEN 'mature'
         WHEN type = 2 AND "interval" < 1814400 THEN 'young' ELSE 'unknown' END AS stage,
    count(*) AS cards, coalesce(sum(lapses), 0)::BIGINT AS lapses,
    coalesce(sum(reps_left), 0)::BIGINT AS reps_left, avg(factor) FILTER (factor > 0) AS mean_factor
FROM transform_cards c
LEFT JOIN transform_notes n ON n.collection_id = c.collection_id AND n.id = c.note_id
GROUP BY ALL
