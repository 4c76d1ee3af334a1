-- uses: works_library_author_link, named_records
SELECT record_id, source, r.library_id, l.work_id, position, author_id, library_author_id, w.title, w.abstract,
       paper_vector AS vector
FROM named_records r JOIN works_library_author_link l ON l.library_id = r.library_id
JOIN works_dump_load w ON w.work_id = l.work_id
LEFT JOIN papers ON paper_id = w.catalog_id
JOIN name_keys a ON a.name = r.name
JOIN name_keys b ON b.name = library_name, LATERAL (/* include: name_measures */) m
WHERE starts_with(source, 'set_') AND loose_outside
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY m.distance, same_sound DESC, similarity DESC, l.work_id, position) = 1
