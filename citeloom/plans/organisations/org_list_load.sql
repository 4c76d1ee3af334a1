SELECT aff_id, nullif(catalog_id, 0) AS catalog_id, nullif(directory_id, '') AS directory_id,
       nullif(registry_id, '') AS registry_id, nullif(name, '') AS name,
       sets[1] AS names, sets[2] AS urls, sets[3] AS pages, sets[4] AS acronyms, sets[5] AS kb_ids,
       nullif(city, '') AS city, nullif(country_code, '') AS country_code, nullif(latitude, 0) AS latitude,
       nullif(longitude, 0) AS longitude, nullif(paper_count, 0) AS paper_count
FROM (
    SELECT *, [list_sort(list_distinct([p FOR p IN string_split(coalesce(joined, ''), '||') IF p <> ''])) FOR joined IN
               [normalized_names, regexp_replace(urls, 'http://|https://|/', '', 'g'), page_urls, acronyms, kb_ids]
              ] AS sets
    FROM organisations
)
