-- uses: distinct_library
WITH cells(column_name, value) AS (
    SELECT 'library_id', library_id FROM distinct_library
    UNION ALL SELECT 'doi', lower(nullif(doi, '')) FROM distinct_library
    UNION ALL SELECT 'catalog_id', named_id::VARCHAR FROM distinct_library
    UNION ALL SELECT 'author_id', nullif(id, '')
    FROM (SELECT unnest(flatten([a.ids FOR a IN l.authors])) AS id FROM distinct_library l)
), uses AS (
    SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS n_filled,
       count(value) AS n_distinct, count(value) FILTER (n > 1) AS n_repeated
FROM (VALUES ('library_id'), ('doi'), ('catalog_id'), ('author_id')) AS ids(column_name)
LEFT JOIN uses USING (column_name)
GROUP BY column_name
