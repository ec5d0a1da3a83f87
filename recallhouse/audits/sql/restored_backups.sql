WITH credited AS (
    SELECT *, min(collection_id) OVER (PARTITION BY id, cid) AS original_id,
           count(*) OVER (PARTITION BY collection_id) AS reviews
    FROM revlog
)
SELECT collection_id, original_id, count(*) AS shared_reviews, epoch_ms(max(id)) AS last_shared,
       reviews, count(*) / reviews AS share
FROM credited WHERE cid IS NOT NULL AND original_id != collection_id
GROUP BY collection_id, original_id, reviews
