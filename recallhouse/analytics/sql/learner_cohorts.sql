WITH months AS (
    SELECT collection_id, date_trunc('month', epoch_ms(id))::DATE AS month FROM revlog
), members AS (
    SELECT collection_id, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM months GROUP BY collection_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT collection_id) AS active_learners, count(*) AS reviews, cohort_size,
       active_learners / cohort_size AS active_share
FROM months JOIN members USING (collection_id) GROUP BY cohort_month, month, cohort_size
