WITH days AS (
    SELECT collection_id, epoch_ms(id)::DATE AS study_date, count(*) AS answers,
           count(*) FILTER (ease > 1) AS recalled
    FROM revlog WHERE type = 1 AND ease BETWEEN 1 AND 4 GROUP BY ALL
)
SELECT today.*, sum(earlier.answers)::BIGINT AS answers_30d,
       sum(earlier.recalled) / sum(earlier.answers) AS retention_30d
FROM days today JOIN days earlier
  ON earlier.collection_id = today.collection_id
 AND today.study_date - earlier.study_date BETWEEN 0 AND 29
GROUP BY ALL
