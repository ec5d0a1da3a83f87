-- uses: review_report
SELECT language,
    if(total_note_reviews = 1, 0,
       least(10 * (review_rank_for_note - 1) // greatest(total_note_reviews - 1, 1), 9))::INTEGER
        AS decile,
    count(*) AS reviews, count(DISTINCT (collection_id, note_id)) AS notes, avg(ease) AS mean_ease,
    avg(ease_difference_from_first) AS mean_gain, avg(time)::DOUBLE AS mean_seconds
FROM review_report GROUP BY ALL
