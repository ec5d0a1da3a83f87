WITH delays AS (
    SELECT collection_id, ease, lag(ivl) OVER card AS planned,
           epoch_ms(id)::DATE - epoch_ms(lag(id) OVER card)::DATE - planned AS delay
    FROM revlog WHERE cid IS NOT NULL
    WINDOW card AS (PARTITION BY collection_id, cid ORDER BY id)
)
SELECT collection_id,
    CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_time' WHEN delay <= 7 THEN 'late'
         ELSE 'very_late' END AS band,
    count(*) AS answers, avg((ease > 1)::INTEGER) AS pass_rate, avg(delay) AS mean_delay_days
FROM delays WHERE planned > 0 AND ease BETWEEN 1 AND 4 GROUP BY ALL
