-- uses: person_id_link
SELECT account_id, count(*) AS n_pairs, count(library_author_id) AS n_with_library_author,
       count(l.person_id) AS n_with_person_id, list_sort(list_distinct(list(author_id))) AS author_ids,
       list_sort(list_distinct(list(library_author_id))) AS library_author_ids,
       list_sort(list_distinct(list(l.person_id))) AS person_ids
FROM person_id_link l JOIN authors USING (author_id)
JOIN named_records r ON lower(r.doi) = l.doi
JOIN name_keys a ON a.name = normalized_name
JOIN name_keys b ON b.name = r.name, LATERAL (/* include: name_measures */) m
WHERE source = 'publisher' AND account_id <> '' AND (m.strict OR b.short_key = l.library_short_key)
GROUP BY account_id
