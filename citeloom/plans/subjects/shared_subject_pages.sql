SELECT page, count(*) AS n_uses, list_sort(list_distinct(list(term_id))) AS subject_ids
FROM (SELECT term_id, unnest(source_pages) AS page FROM catalog_terms WHERE kind = 'subject')
WHERE page IS NOT NULL
GROUP BY page
HAVING count(*) > 1
