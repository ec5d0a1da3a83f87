-- Every card of the full copy (without seq) and of the feed, in the raw table's columns.
SELECT seq, batch_date, collection_id, id, nid AS note_id, mod AS modif_date, type, due,
       if(ivl < 0, -ivl::BIGINT, ivl::BIGINT * 86400) AS "interval", factor, reps, lapses,
       (left_packed % 1000 + 1000) % 1000 AS reps_left
FROM (FROM cards UNION BY NAME FROM cards_feed)
