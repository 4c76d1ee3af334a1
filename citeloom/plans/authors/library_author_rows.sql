-- uses: name_keys, distinct_library
SELECT library_id, CAST(place AS INTEGER) AS position, nullif(lower(doi), '') AS doi, named_id AS catalog_id,
       list_sort(list_distinct(coalesce(study_fields, []))) AS study_fields, author.name AS name, full_key,
       short_key, nullif(array_to_string(author.ids, ''), '') AS library_author_id
FROM (SELECT *, unnest(l.authors) AS author, generate_subscripts(l.authors, 1) AS place FROM distinct_library l)
LEFT JOIN name_keys k ON k.name = author.name
