WITH pauses AS (
    SELECT *, id - lag(id) OVER (PARTITION BY collection_id ORDER BY id) AS pause
    FROM (SELECT DISTINCT collection_id, id FROM revlog_feed)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000)
                  OVER (PARTITION BY collection_id ORDER BY id) AS session_no
    FROM pauses
)
SELECT collection_id, epoch_ms(min(id)) AS started_at, epoch_ms(max(id)) AS ended_at,
       count(*) AS reviews
FROM numbered GROUP BY collection_id, session_no
