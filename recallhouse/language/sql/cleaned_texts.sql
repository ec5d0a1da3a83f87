-- Every different field and phrase with its cleaned form.
-- uses: note_texts
WITH texts AS (
    SELECT field AS text FROM note_texts
    UNION SELECT phrase FROM language_samples WHERE phrase IS NOT NULL
), steps AS (
    SELECT text,
        '\t-\r\x1c-\x1f\x85\p{Z}' AS blank,
        '[^\p{L}\p{N}_' || blank || '-]' AS symbol,
        -- lower() maps single code points, so the dotted I and the final sigma come first.
        '[\p{Lu}\p{Ll}\p{Lt}]' AS cased,
        '[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·‘’]*' AS ignorable,
        regexp_replace(text, 'Σ(' || ignorable || cased || ')', 'σ\1', 'g') AS sigma_once,
        regexp_replace(sigma_once, 'Σ(' || ignorable || cased || ')', 'σ\1', 'g') AS sigma_inner,
        regexp_replace(sigma_inner, '(' || cased || ignorable || ')Σ', '\1ς', 'g') AS sigma_final,
        lower(replace(sigma_final, 'İ', 'i' || chr(775))) AS lowered,
        replace(replace(lowered, chr(10), ' '), '&nbsp;', ' ') AS spaced,
        regexp_replace(spaced, '\[[^\]]*\]', '', 'g') AS no_brackets,
        regexp_replace(no_brackets, '\([^)]*\)', '', 'g') AS no_remarks,
        regexp_replace(no_remarks, '<[^>]*>', '', 'g') AS no_tags,
        regexp_replace(no_tags, symbol || '{2,}', '', 'g') AS no_runs,
        regexp_replace(no_runs, '(^|[' || blank || '-])' || symbol, '\1', 'g') AS no_leading,
        regexp_replace(no_leading, symbol || '($|[' || blank || '-])', '\1', 'g') AS no_trailing
    FROM texts
)
SELECT text,
    regexp_replace(no_trailing, '\p{Nd}', '', 'g') AS cleaned,
    trim(regexp_replace(cleaned, '[' || blank || ']+', ' ', 'g'), ' ') AS term,
    if(term = '', 0, len(string_split(term, ' ')))::INTEGER AS word_count,
    length(term) >= 2 AS eligible
FROM steps
