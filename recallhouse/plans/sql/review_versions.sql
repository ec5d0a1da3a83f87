-- Every review of the full copy (without seq) and of the feed, in the raw table's columns.
SELECT seq, batch_date, collection_id, id, cid AS card_id, ease,
       if(ivl < 0, -ivl::BIGINT, ivl::BIGINT * 86400) AS ivl,
       if(lastivl < 0, -lastivl::BIGINT, lastivl::BIGINT * 86400) AS lastivl,
       (time * 0.001)::DECIMAL(19, 3) AS time, type, epoch_ms(id) AS review_date
FROM (FROM revlog UNION BY NAME FROM revlog_feed)
