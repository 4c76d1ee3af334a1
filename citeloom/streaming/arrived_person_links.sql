-- uses: catalog_author_rows, named_records
SELECT record_id, paper_id, author_id, person_id
FROM catalog_author_rows c JOIN authors USING (author_id)
JOIN named_records r ON lower(r.doi) = c.doi
JOIN name_keys a ON a.name = normalized_name
JOIN name_keys b ON b.name = r.name, LATERAL (/* include: name_measures */) m
WHERE source = 'person_file' AND person_id <> '' AND m.strict
