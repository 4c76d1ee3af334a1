WITH entries AS (
    SELECT DISTINCT ON (registry_id) registry_id, name,
           [p FOR p IN string_split(registry_id, '|') IF p NOT IN ('', 'null')] AS own,
           [p FOR p IN string_split(new_registry_id, '|') IF p NOT IN ('', 'null')] AS renewed,
           [p FOR p IN string_split(parent_ids, '|') IF p NOT IN ('', 'null')] AS parents
    FROM organisations
    WHERE registry_id <> ''
    ORDER BY registry_id, aff_id
)
SELECT DISTINCT record_id, match_position, e.name AS expected_name, f.name AS found_name,
       coalesce(list_has_any(string_split(found_registry_ids, '|'), e.renewed), false) AS exact_match,
       coalesce(list_has_any(e.parents, f.parents), false) AS parent_match,
       coalesce(list_has_any(list_concat(f.own, f.parents), list_concat(e.renewed, e.parents)), false) AS any_match
FROM author_records
LEFT JOIN entries e ON e.registry_id = expected_registry_id
LEFT JOIN entries f ON f.registry_id = found_registry_ids
WHERE match_position IS NOT NULL
