SELECT c.collection_id, c.id AS card_id, reps, lapses,
       count(*) FILTER (ease BETWEEN 1 AND 4) AS logged_reps,
       count(*) FILTER (ease = 1 AND r.type IN (1, 3)) AS logged_lapses
FROM cards c LEFT JOIN revlog r ON c.collection_id = r.collection_id AND c.id = r.cid
GROUP BY ALL
HAVING reps IS DISTINCT FROM logged_reps OR lapses IS DISTINCT FROM logged_lapses
