WITH days AS (
    SELECT DISTINCT collection_id, epoch_ms(id)::DATE AS day FROM revlog WHERE ease BETWEEN 1 AND 4
), runs AS (
    SELECT collection_id, count(*) AS days, min(day) AS first_day, max(day) AS last_day
    FROM (SELECT *, day - (rank() OVER (PARTITION BY collection_id ORDER BY day))::INTEGER AS run
          FROM days)
    GROUP BY collection_id, run
)
SELECT collection_id, sum(days)::BIGINT AS study_days, count(*) AS streaks,
       max(days) AS longest_streak, first(first_day ORDER BY days DESC, first_day) AS longest_start,
       max(last_day) AS last_day, last(days ORDER BY first_day) AS last_streak
FROM runs GROUP BY collection_id
