-- The rows of `unmerged` after merging each `chosen` target t with its partner p.
SELECT t.lead_id AS lead_id,
       concat(coalesce(t.catalog_id, p.catalog_id), '_' || coalesce(t.directory_id, p.directory_id),
              '_' || coalesce(t.registry_id, p.registry_id)) AS aff_id,
       t.n_sources + p.n_sources AS n_sources, coalesce(t.catalog_id, p.catalog_id) AS catalog_id,
       coalesce(t.directory_id, p.directory_id) AS directory_id,
       coalesce(t.registry_id, p.registry_id) AS registry_id, t.name AS name,
       list_sort(list_distinct(t.names || p.names)) AS names, list_sort(list_distinct(t.urls || p.urls)) AS urls,
       list_sort(list_distinct(t.pages || p.pages)) AS pages,
       list_sort(list_distinct(t.acronyms || p.acronyms)) AS acronyms,
       list_sort(list_distinct(t.kb_ids || p.kb_ids)) AS kb_ids, coalesce(t.city, p.city) AS city,
       coalesce(t.country_code, p.country_code) AS country_code, coalesce(t.latitude, p.latitude) AS latitude,
       coalesce(t.longitude, p.longitude) AS longitude, coalesce(t.paper_count, p.paper_count) AS paper_count
FROM chosen
UNION ALL BY NAME
SELECT * FROM unmerged WHERE lead_id NOT IN (SELECT unnest([t.lead_id, p.lead_id]) FROM chosen)
