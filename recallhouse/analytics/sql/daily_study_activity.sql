-- uses: review_report
SELECT collection_id, review_date::DATE AS study_date, language, count(*) AS reviews,
       count(DISTINCT note_id) AS notes, count(*) FILTER (review_rank_for_note = 1) AS new_notes,
       count(*) FILTER (ease = 1) AS failures,
       coalesce(sum(time), 0)::DECIMAL(29, 3) AS total_seconds
FROM review_report GROUP BY ALL
