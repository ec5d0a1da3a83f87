-- uses: session_reviews
WITH timed AS (
    SELECT *, (id - min(id) OVER (PARTITION BY collection_id, session_no)) // 60000 AS minutes
    FROM session_reviews
), answers AS (
    SELECT *, avg((ease > 1)::INTEGER) OVER (PARTITION BY collection_id) AS own_rate
    FROM timed WHERE type = 1 AND ease BETWEEN 1 AND 4
)
SELECT if(minutes = 0, 0, power(2, floor(log2(greatest(minutes, 1)))))::BIGINT AS minutes_from,
       count(DISTINCT collection_id) AS learners, count(*) AS answers,
       avg((ease > 1)::INTEGER) AS pass_rate, avg(own_rate) AS expected_pass_rate,
       avg(time) / 1000 AS mean_seconds
FROM answers GROUP BY ALL
