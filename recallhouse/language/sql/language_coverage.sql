-- uses: text_matches, candidate_fields, count_reviews_per_note
WITH outcomes AS (
    SELECT n.collection_id, total_reviews, language IS NOT NULL AND word IS NULL AS is_sentence,
        CASE WHEN detector IS NOT NULL THEN detector
             WHEN flds IS NULL OR NOT contains(flds, chr(31)) THEN 'no_fields'
             WHEN NOT EXISTS (FROM candidate_fields c
                              WHERE c.collection_id = n.collection_id AND c.note_id = n.id
                                AND c.eligible) THEN 'no_text'
             ELSE 'other_language' END AS outcome
    FROM notes n LEFT JOIN text_matches USING (flds)
    LEFT JOIN count_reviews_per_note r ON r.collection_id = n.collection_id AND r.note_id = n.id
)
SELECT collection_id, outcome, count(*) AS notes, count(*) FILTER (is_sentence) AS sentences,
       coalesce(sum(total_reviews), 0)::BIGINT AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY collection_id) AS share
FROM outcomes GROUP BY collection_id, outcome
