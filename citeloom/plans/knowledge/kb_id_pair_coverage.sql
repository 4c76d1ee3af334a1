-- uses: kb_organisations
WITH systems AS (
    SELECT unnest(['catalog_id', 'directory_id', 'funder_id', 'name_id', 'open_id', 'registry_id']) AS name,
           unnest(range(1, 7)) AS place
), held AS (
    SELECT id, [catalog_id, directory_id, funder_id, name_id, open_id, registry_id] AS ids FROM kb_organisations
)
SELECT id_a, id_b, count(id) AS n_rows, count(*) FILTER (x <> '' AND y <> '') AS n_both,
       count(DISTINCT id) FILTER (x <> '' AND y <> '') AS n_entities,
       count(DISTINCT x) FILTER (x <> '' AND y <> '') AS n_distinct_a,
       count(DISTINCT y) FILTER (x <> '' AND y <> '') AS n_distinct_b
FROM (SELECT a.name AS id_a, b.name AS id_b, id, ids[a.place] AS x, ids[b.place] AS y
      FROM systems a JOIN systems b ON a.name < b.name LEFT JOIN held ON true)
GROUP BY id_a, id_b
