-- uses: topic_cited
WITH buckets AS (
    SELECT unnest(range(1, 23))::INTEGER AS bucket, unnest([NULL] || bounds) AS from_count,
           unnest(bounds) AS to_count
    FROM (SELECT [1, 2, 3, 4, 10, 20, 30, 40] || range(50, 501, 50) || [1000, 2000, 5000] AS bounds)
)
SELECT bucket, from_count, to_count, count(paper_id) AS n_papers
FROM buckets
LEFT JOIN topic_cited ON coalesce(n_citing >= from_count, true) AND coalesce(n_citing < to_count, true)
GROUP BY ALL
