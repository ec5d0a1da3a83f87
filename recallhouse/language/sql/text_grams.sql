-- How often each gram occurs in each cleaned text that a detector can judge.
-- uses: cleaned_texts
WITH numbered AS (
    SELECT cleaned, md5_number(cleaned) AS text_id
    FROM (SELECT DISTINCT cleaned FROM cleaned_texts WHERE eligible)
), letters AS (
    SELECT text_id, unnest(string_split(' ' || cleaned || ' ', '')) AS letter,
           unnest(range(length(cleaned) + 2)) AS place
    FROM numbered
), starts AS (
    SELECT text_id, letter, lead(letter) OVER w AS second, lead(letter, 2) OVER w AS third
    FROM letters WINDOW w AS (PARTITION BY text_id ORDER BY place)
), grams AS (
    SELECT text_id, unnest([letter, letter || second, letter || second || third]) AS gram
    FROM starts
)
SELECT cleaned, gram, occurrences
FROM (SELECT text_id, gram, count(*) AS occurrences FROM grams WHERE gram IS NOT NULL GROUP BY ALL)
JOIN numbered USING (text_id)
