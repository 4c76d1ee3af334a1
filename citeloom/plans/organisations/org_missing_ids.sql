-- uses: org_list_load
SELECT aff_id, gap, row_number() OVER (PARTITION BY gap ORDER BY paper_count DESC NULLS LAST, aff_id) AS position,
       name, paper_count
FROM (
    SELECT *, CASE WHEN catalog_id IS NOT NULL AND directory_id IS NULL AND registry_id IS NULL THEN 'catalog_only'
                   WHEN directory_id IS NOT NULL AND registry_id IS NULL THEN 'no_registry'
                   WHEN registry_id IS NOT NULL AND len(kb_ids) > 0 AND directory_id IS NULL THEN 'no_directory'
              END AS gap
    FROM org_list_load
)
WHERE gap IS NOT NULL
