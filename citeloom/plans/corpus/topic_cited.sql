-- uses: topic_rows
SELECT cited_id AS paper_id, count(DISTINCT named_id) AS n_citing
FROM paper_references r JOIN topic_rows ON named_id = r.paper_id
GROUP BY cited_id
