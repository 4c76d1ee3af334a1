-- uses: person_id_link
WITH RECURSIVE links(a, b) AS MATERIALIZED (
    SELECT x.author_id, y.author_id FROM person_id_link x JOIN person_id_link y USING (library_author_id)
    UNION
    SELECT x.author_id, y.author_id FROM person_id_link x JOIN person_id_link y USING (person_id)
), reached(author_id, other_id) AS (
    SELECT author_id, author_id FROM person_id_link
    UNION
    SELECT author_id, b FROM reached JOIN links ON a = other_id
)
SELECT r.author_id, min(other_id) AS cluster_id, count(DISTINCT other_id) AS cluster_size,
       count(DISTINCT person_id) AS n_person_ids
FROM reached r JOIN person_id_link l ON l.author_id = other_id
GROUP BY r.author_id
