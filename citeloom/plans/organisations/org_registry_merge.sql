-- uses: org_directory_merge
WITH unmerged AS (
    SELECT * FROM org_directory_merge
), chosen AS (
    SELECT t, p
    FROM unmerged t JOIN unmerged p ON t.country_code = p.country_code
    WHERE t.catalog_id IS NOT NULL AND t.directory_id IS NULL AND t.registry_id IS NULL AND p.catalog_id IS NULL
      AND list_has_any(t.names, p.names) AND (list_has_any(t.urls, p.urls) OR list_has_any(t.pages, p.pages))
    QUALIFY row_number() OVER (
        PARTITION BY t.catalog_id ORDER BY round(/* include: overlap_score */, 9) DESC, t.lead_id, p.lead_id) = 1
)
/* include: merged_rows */
