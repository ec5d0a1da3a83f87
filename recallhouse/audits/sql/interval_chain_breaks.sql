-- uses: transform_revlog
SELECT collection_id, id AS review_id, card_id, lag(id) OVER card AS previous_review_id,
       lag(ivl) OVER card AS expected_seconds, lastivl AS logged_seconds
FROM transform_revlog WHERE card_id IS NOT NULL
WINDOW card AS (PARTITION BY collection_id, card_id ORDER BY id)
QUALIFY expected_seconds != logged_seconds
