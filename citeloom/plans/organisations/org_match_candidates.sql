-- uses: org_list_load
SELECT t.aff_id AS target_id, p.aff_id AS partner_id, t.directory_id, /* include: overlap_score */ AS score
FROM org_list_load t JOIN org_list_load p ON t.country_code = p.country_code
WHERE t.directory_id IS NOT NULL AND t.registry_id IS NULL AND p.directory_id IS NULL
  AND list_has_any(t.names, p.names) AND list_has_any(t.urls, p.urls)
