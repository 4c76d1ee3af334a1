-- uses: org_list_load, name_keys
WITH texts AS (
    SELECT original_affiliation, count(*) AS n_rows
    FROM paper_authors
    WHERE affiliation_id IS NULL AND original_affiliation <> ''
    GROUP BY ALL
), known AS (
    SELECT catalog_id, full_key
    FROM (SELECT catalog_id, unnest(names) AS name FROM org_list_load) JOIN name_keys USING (name)
)
SELECT original_affiliation, n_rows,
       CASE count(DISTINCT catalog_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
       CASE WHEN count(DISTINCT catalog_id) = 1 THEN min(catalog_id) END AS catalog_id
FROM (SELECT *, unnest(regexp_split_to_array(original_affiliation, '[,;]')) AS name FROM texts)
JOIN name_keys USING (name)
LEFT JOIN known USING (full_key)
GROUP BY original_affiliation, n_rows
