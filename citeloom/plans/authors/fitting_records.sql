-- Each catalog link with the records on either of its DOIs whose name fits it.
-- uses: catalog_library_author_link, named_records
SELECT l AS link, r.source, lower(r.doi) AS doi, r.person_id, r.account_id
FROM catalog_library_author_link l JOIN authors USING (author_id)
CROSS JOIN unnest(list_distinct([l.doi, l.library_doi])) AS sought(doi)
JOIN named_records r ON lower(r.doi) = sought.doi
JOIN name_keys a ON a.name = normalized_name
JOIN name_keys b ON b.name = r.name, LATERAL (/* include: name_measures */) m
WHERE m.strict OR b.short_key = l.library_short_key
