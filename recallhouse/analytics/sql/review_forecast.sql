WITH reviewed AS (
    SELECT collection_id, cid AS id, max(r.id) AS last_id, last(ivl ORDER BY r.id) AS last_ivl,
           avg(time) FILTER (time >= 0) / 1000 AS seconds
    FROM revlog r WHERE r.id <= epoch_ms(DATE '2026-01-01') GROUP BY collection_id, cid
), timed AS (
    SELECT collection_id, last_id, seconds, coalesce(last_ivl, ivl)::BIGINT AS gap,
           last_id + gap * if(gap < 0, -1000, 86400000) AS due_ms
    FROM cards LEFT JOIN reviewed USING (collection_id, id)
), dated AS (
    SELECT *,
        if(due_ms IS NULL, NULL, epoch_ms(least(due_ms, epoch_ms(DATE '9999-12-31')))::DATE)
            AS due_date,
        CASE WHEN last_id IS NULL THEN 'new' WHEN due_ms IS NULL THEN 'unknown'
             WHEN due_date < DATE '2026-01-01' THEN 'overdue' ELSE 'coming' END AS status
    FROM timed
)
SELECT collection_id, status, due_date, count(*) AS cards_due,
       coalesce(sum(seconds), 0) AS expected_seconds,
       if(due_date IS NULL, NULL, sum(count(*)) OVER earlier)::BIGINT AS cards_due_by
FROM dated GROUP BY collection_id, status, due_date
WINDOW earlier AS (PARTITION BY collection_id ORDER BY due_date NULLS LAST)
