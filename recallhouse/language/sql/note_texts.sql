-- Every different note text of the full copy and the feed, split into fields.
SELECT flds, len(fields) AS field_count,
       unnest(range(len(fields)))::INTEGER AS position, unnest(fields) AS field
FROM (SELECT flds, string_split(flds, chr(31)) AS fields
      FROM (SELECT flds FROM notes UNION SELECT flds FROM notes_feed))
