-- uses: review_report
SELECT first_ease, least(review_rank_for_note, 20)::INTEGER AS attempt, count(*) AS answers,
       avg((ease > 1)::INTEGER) AS pass_rate,
       count(*) FILTER (ease_difference_from_first > 0) AS improved,
       avg(ease_difference_from_last) AS mean_change
FROM review_report
WHERE review_rank_for_note > 1 AND ease BETWEEN 1 AND 4 AND first_ease BETWEEN 1 AND 4
GROUP BY ALL
