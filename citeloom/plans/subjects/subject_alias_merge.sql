WITH pieces AS (
    SELECT DISTINCT term_id, unnest(string_split(element, '|')) AS piece
    FROM (SELECT term_id, unnest(list_concat(kb_aliases, thesaurus_aliases, [normalized_name])) AS element
          FROM catalog_terms)
)
SELECT t.term_id AS subject_id, coalesce(string_agg(piece, '||' ORDER BY piece), '') AS all_names,
       CAST(count(piece) AS INTEGER) AS n_names
FROM catalog_terms t LEFT JOIN pieces p ON p.term_id = t.term_id AND piece <> ''
WHERE kind = 'subject'
GROUP BY t.term_id
