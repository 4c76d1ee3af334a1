-- uses: works_library_author_link, named_records
SELECT l.doi, account_id, record_id, work_id, position, author_id, library_author_id,
       coalesce(r.person_id <> '' AND r.person_id = l.person_id, false) AS same_person_id
FROM named_records r JOIN works_library_author_link l ON l.doi = lower(r.doi)
LEFT JOIN name_keys a ON a.name = r.name
LEFT JOIN name_keys b ON b.name = l.name, LATERAL (/* include: name_measures */) m
WHERE source = 'publisher' AND account_id <> '' AND (same_person_id OR loose_outside)
QUALIFY row_number() OVER (
    PARTITION BY l.doi, account_id
    ORDER BY same_person_id DESC, m.distance NULLS LAST, same_sound DESC, similarity DESC, record_id, work_id,
             position) = 1
