-- uses: usable_samples, text_grams, fit_fallback_profiles
WITH languages AS (
    SELECT language, -ln(sum(occurrences)
                         + (SELECT count(DISTINCT gram) FROM fit_fallback_profiles)) AS unseen
    FROM fit_fallback_profiles GROUP BY language
), asked AS (
    SELECT sample_id, gram, occurrences AS times,
           unnest((SELECT list(language) FROM languages)) AS language
    FROM usable_samples JOIN text_grams USING (cleaned)
    WHERE held_out AND gram IN (SELECT gram FROM fit_fallback_profiles)
), totals AS (
    SELECT sample_id, language, fsum(times * coalesce(log_probability, unseen)) AS total,
           max(total) OVER (PARTITION BY sample_id) AS best
    FROM asked JOIN languages USING (language)
    LEFT JOIN fit_fallback_profiles USING (language, gram)
    GROUP BY sample_id, language
)
SELECT sample_id, label, min(language) FILTER (total >= best - 1e-9) AS predicted,
       max(total) AS score
FROM usable_samples LEFT JOIN totals USING (sample_id)
WHERE held_out GROUP BY ALL
