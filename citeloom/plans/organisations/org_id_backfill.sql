-- uses: org_list_load, kb_organisations
SELECT *, coalesce(registry_id IN (SELECT registry_id FROM organisations), false) AS already_listed
FROM (
    SELECT *, CASE WHEN len(candidates) = 1 THEN candidates[1] END AS registry_id
    FROM (SELECT aff_id, o.directory_id, list_sort(list_distinct(list(nullif(k.registry_id, '')))) AS candidates
          FROM org_list_load o LEFT JOIN kb_organisations k ON k.directory_id = lower(o.directory_id)
          WHERE o.directory_id IS NOT NULL AND o.registry_id IS NULL
          GROUP BY ALL)
)
