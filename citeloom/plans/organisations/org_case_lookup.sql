-- uses: org_registry_merge
SELECT * FROM (
    SELECT lead_id, aff_id, name, len([n FOR n IN names IF contains(n, 'hospital of b')]) > 0 AS by_phrase,
           list_contains(names, 'central laboratory') AS by_name,
           EXISTS (FROM author_records WHERE match_position = -2 AND expected_registry_id = registry_id) AS by_id
    FROM org_registry_merge
)
WHERE by_phrase OR by_name OR by_id
