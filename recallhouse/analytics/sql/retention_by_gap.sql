-- uses: review_report
SELECT language, power(2, floor(log2(minutes_since_last_review)))::BIGINT AS gap_from,
       count(*) AS answers, count(DISTINCT collection_id) AS learners,
       count(*) FILTER (ease > 1) AS recalled, avg((ease > 1)::INTEGER) AS retention
FROM review_report WHERE review_rank_for_note > 1 AND ease BETWEEN 1 AND 4 GROUP BY ALL
