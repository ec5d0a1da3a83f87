SELECT date_trunc('hour', epoch_ms(id)) AS hour_start,
       count(DISTINCT (collection_id, id)) AS reviews, count(DISTINCT collection_id) AS learners
FROM revlog_feed GROUP BY ALL
