-- uses: catalog_library_author_link
SELECT paper_id, library_id, doi, library_doi, count(DISTINCT author_id) AS n_authors
FROM catalog_library_author_link
WHERE doi <> library_doi
GROUP BY ALL
