-- uses: catalog_author_rows, library_author_rows
WITH pairs AS (
    SELECT DISTINCT c.paper_id, c.author_id, l.library_id, l.library_author_id, l.doi AS library_doi,
           l.name AS library_name, l.short_key AS library_short_key, c.full_key = l.full_key AS same_key
    FROM catalog_author_rows c JOIN library_author_rows l ON l.catalog_id = c.paper_id
    JOIN authors USING (author_id)
    JOIN name_keys a ON a.name = normalized_name
    JOIN name_keys b ON b.name = l.name, LATERAL (/* include: name_measures */) m
    WHERE m.strict
)
SELECT paper_id, author_id, doi, full_key, short_key, library_id, library_author_id, library_doi, library_name,
       library_short_key
FROM catalog_author_rows LEFT JOIN pairs USING (paper_id, author_id)
QUALIFY count(*) OVER (PARTITION BY paper_id, author_id) = 1 OR same_key
