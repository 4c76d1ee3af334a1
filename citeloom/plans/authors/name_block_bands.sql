-- uses: catalog_author_rows
WITH bands AS (
    SELECT size_above, lead(size_above) OVER (ORDER BY size_above) AS size_below
    FROM (SELECT unnest([0, 1000, 10000, 50000, 100000, 200000]::BIGINT[]) AS size_above)
), blocks AS (
    SELECT count(*) AS size FROM catalog_author_rows WHERE short_key IS NOT NULL GROUP BY short_key
)
SELECT size_above, size_below, count(size) AS n_blocks, CAST(coalesce(sum(size), 0) AS BIGINT) AS n_rows
FROM bands LEFT JOIN blocks ON size > size_above AND (size_below IS NULL OR size < size_below)
GROUP BY size_above, size_below
