-- uses: topic_cited
SELECT coalesce(named_id, paper_id) AS paper_id, named_id IS NOT NULL AS in_core, coalesce(n_citing, 0) AS n_citing
FROM (SELECT DISTINCT named_id FROM topic_rows WHERE named_id IS NOT NULL)
FULL JOIN topic_cited ON paper_id = named_id
WHERE named_id IS NOT NULL OR n_citing > 20
