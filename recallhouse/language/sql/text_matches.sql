-- The first accepted verdict for each note text that has one.
-- uses: field_verdicts
SELECT flds, language, word, detector, position
FROM field_verdicts
WHERE position < least(3, field_count) - 1 AND language IN ('pt', 'pl', 'it')
QUALIFY row_number() OVER (PARTITION BY flds ORDER BY detector = 'fallback', position) = 1
