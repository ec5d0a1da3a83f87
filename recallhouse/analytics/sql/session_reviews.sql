-- Every source review with the number of its study session.
SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000)
              OVER (PARTITION BY collection_id ORDER BY id) AS session_no
FROM (SELECT *, id - lag(id) OVER (PARTITION BY collection_id ORDER BY id) AS pause FROM revlog)
