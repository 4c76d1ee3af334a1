-- uses: org_list_load
WITH RECURSIVE links AS MATERIALIZED (
    SELECT x.aff_id AS a, y.aff_id AS b
    FROM org_list_load x, org_list_load y
    WHERE x.catalog_id = y.catalog_id OR x.directory_id = y.directory_id OR x.registry_id = y.registry_id
       OR (x.country_code = y.country_code AND list_has_any(x.names, y.names)
           AND (list_has_any(x.urls, y.urls) OR list_has_any(x.pages, y.pages)))
), reached(aff_id, other_id) AS (
    SELECT aff_id, aff_id FROM org_list_load
    UNION
    SELECT aff_id, b FROM reached JOIN links ON a = other_id
)
SELECT aff_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY aff_id
