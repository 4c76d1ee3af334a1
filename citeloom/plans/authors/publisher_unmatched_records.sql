-- uses: catalog_author_rows
SELECT DISTINCT record_id, account_id, doi, CASE WHEN doi <> '' THEN 'unknown_doi' ELSE 'no_doi' END AS reason
FROM author_records r
WHERE source = 'publisher' AND NOT EXISTS (FROM catalog_author_rows c WHERE c.doi = lower(r.doi))
