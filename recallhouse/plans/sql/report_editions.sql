-- The learning report over each edition of the staging table.
-- uses: staging_editions
SELECT * EXCLUDE (note_id), note_id,
    count(*) OVER note AS total_note_reviews,
    row_number() OVER history AS review_rank_for_note,
    percent_rank() OVER history AS review_rank_for_note_percentile,
    coalesce((review_id - lag(review_id) OVER history) // 60000 + 1, 1)::INTEGER
        AS minutes_since_last_review,
    ease::INTEGER - if(row_number() OVER history = 1, 10, lag(ease) OVER history)
        AS ease_difference_from_last,
    ease - first(ease) OVER history AS ease_difference_from_first,
    first(ease) OVER history AS first_ease
FROM staging_editions
WHERE note_id IS NOT NULL
WINDOW note AS (PARTITION BY edition, collection_id, note_id),
       history AS (PARTITION BY edition, collection_id, note_id ORDER BY review_id)
