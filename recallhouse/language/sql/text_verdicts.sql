-- Both ready-made detectors' verdicts on each cleaned text that they can judge.
-- uses: cleaned_texts, text_grams
WITH totals AS (
    SELECT cleaned, detector, language, sum(occurrences * weight)::BIGINT AS score
    FROM text_grams JOIN detector_weights USING (gram) GROUP BY ALL
), asked AS (
    SELECT DISTINCT cleaned, unnest(['primary', 'fallback']) AS detector
    FROM cleaned_texts WHERE eligible
)
SELECT cleaned, detector, language, score
FROM asked LEFT JOIN totals USING (cleaned, detector)
QUALIFY row_number() OVER (PARTITION BY cleaned, detector ORDER BY score DESC, language) = 1
