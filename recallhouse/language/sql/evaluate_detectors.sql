-- uses: usable_samples, text_verdicts
SELECT *,
    samples / sum(samples) OVER (PARTITION BY detector, label) AS share_of_label,
    samples / sum(samples) OVER (PARTITION BY detector, predicted) AS share_of_predicted
FROM (SELECT detector, label, coalesce(language, 'NULL') AS predicted, count(*) AS samples,
             count(*) FILTER (word_count <= 3) AS short_samples
      FROM usable_samples JOIN text_verdicts USING (cleaned) GROUP BY ALL)
