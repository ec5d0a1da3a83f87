-- The phrases that have a label and enough text.
-- uses: cleaned_texts
SELECT sample_id, label, held_out, cleaned, word_count
FROM language_samples JOIN cleaned_texts ON phrase = text
WHERE label IS NOT NULL AND eligible
