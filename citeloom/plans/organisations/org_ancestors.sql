WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT *
    FROM (SELECT registry_id AS child, unnest(string_split(parent_ids, '|')) AS parent FROM organisations)
    WHERE child <> '' AND parent NOT IN ('', 'null')
), searches(registry_id, newest, seen, n_links) AS (
    SELECT DISTINCT child, [child], [child], 0 FROM links
    UNION ALL
    SELECT registry_id, list(DISTINCT parent), seen || list(DISTINCT parent), n_links + 1
    FROM (SELECT *, unnest(newest) AS child FROM searches) JOIN links USING (child)
    WHERE NOT list_contains(seen, parent)
    GROUP BY registry_id, seen, n_links
)
SELECT *, ancestor_id NOT IN (SELECT child FROM links) AS is_root
FROM (SELECT registry_id, unnest(newest) AS ancestor_id, n_links FROM searches WHERE n_links > 0)
