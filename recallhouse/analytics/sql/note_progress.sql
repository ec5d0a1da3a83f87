-- uses: review_report
SELECT collection_id, note_id, word, language, count(*) AS reviews,
       min(review_date) AS first_review, max(review_date) AS last_review, first_ease,
       last(ease ORDER BY review_id) AS last_ease, last(ivl ORDER BY review_id) AS last_interval,
       last_ease::INTEGER - first_ease AS ease_gain, count(*) FILTER (ease = 1) AS failures,
       coalesce(sum(time), 0)::DECIMAL(29, 3) AS total_seconds
FROM review_report GROUP BY collection_id, note_id, word, language, first_ease
