-- uses: session_reviews
SELECT collection_id, session_no, epoch_ms(min(id)) AS started_at, epoch_ms(max(id)) AS ended_at,
       count(*) AS reviews, count(DISTINCT cid) AS cards, count(*) FILTER (ease = 1) AS failures,
       (coalesce(sum(time), 0)::BIGINT * 0.001)::DECIMAL(29, 3) AS answer_seconds
FROM session_reviews GROUP BY ALL
