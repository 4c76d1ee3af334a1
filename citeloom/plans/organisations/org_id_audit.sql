-- uses: org_registry_merge
WITH staged AS (
    SELECT 'input' AS stage, [aff_id, catalog_id::VARCHAR, directory_id, registry_id] AS ids FROM org_list_load
    UNION ALL
    SELECT 'merged', [aff_id, catalog_id::VARCHAR, directory_id, registry_id] FROM org_registry_merge
), counted AS (
    SELECT stage, id_column, ids[place] AS value, count(ids) AS n
    FROM (VALUES ('input'), ('merged')) stages(stage)
    CROSS JOIN (VALUES ('aff_id', 1), ('catalog_id', 2), ('directory_id', 3), ('registry_id', 4)) c(id_column, place)
    LEFT JOIN staged USING (stage)
    GROUP BY ALL
)
SELECT stage, id_column, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS n_filled,
       count(value) AS n_distinct, count(value) FILTER (n > 1) AS n_repeated
FROM counted
GROUP BY stage, id_column
