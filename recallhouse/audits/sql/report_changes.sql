-- uses: review_report, stream_report_refresh
SELECT collection_id, review_id,
    CASE WHEN a.note_id IS NULL THEN 'added' WHEN b.note_id IS NULL THEN 'removed'
         ELSE 'updated' END AS change,
    if(change = 'updated',
       (a.ease, a.ivl, a.time, a.type) IS DISTINCT FROM (b.ease, b.ivl, b.time, b.type),
       NULL) AS answer_changed,
    if(change = 'updated',
       (a.note_id, a.word, a.language) IS DISTINCT FROM (b.note_id, b.word, b.language),
       NULL) AS label_changed,
    if(change = 'updated',
       (a.total_note_reviews, a.review_rank_for_note, a.minutes_since_last_review,
        a.ease_difference_from_last, a.ease_difference_from_first, a.first_ease)
       IS DISTINCT FROM
       (b.total_note_reviews, b.review_rank_for_note, b.minutes_since_last_review,
        b.ease_difference_from_last, b.ease_difference_from_first, b.first_ease),
       NULL) AS history_changed
FROM review_report a FULL JOIN stream_report_refresh b USING (collection_id, review_id)
WHERE change != 'updated' OR answer_changed OR label_changed OR history_changed
