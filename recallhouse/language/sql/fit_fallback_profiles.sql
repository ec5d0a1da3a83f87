-- uses: usable_samples, text_grams
WITH counts AS (
    SELECT label AS language, gram, sum(occurrences)::BIGINT AS occurrences
    FROM usable_samples JOIN text_grams USING (cleaned)
    WHERE NOT held_out AND replace(gram, ' ', '') != '' GROUP BY ALL
)
SELECT *, ln((occurrences + 1) / (sum(occurrences) OVER (PARTITION BY language)
                                  + (SELECT count(DISTINCT gram) FROM counts))) AS log_probability
FROM counts
