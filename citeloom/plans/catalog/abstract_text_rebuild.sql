WITH indexes AS (
    SELECT paper_id,
           json_transform(CASE WHEN json_valid(abstract_index) THEN abstract_index END,
                          '{"InvertedIndex": "MAP(VARCHAR, BIGINT[])"}').InvertedIndex AS tokens
    FROM papers
), texts AS (
    SELECT paper_id, string_agg(entry.key, ' ' ORDER BY place, entry.key) AS abstract
    FROM (SELECT paper_id, entry, unnest(entry.value) AS place
          FROM (SELECT paper_id, unnest(map_entries(tokens)) AS entry FROM indexes))
    WHERE place IS NOT NULL
    GROUP BY paper_id
)
SELECT paper_id, CASE WHEN tokens IS NOT NULL THEN coalesce(abstract, '') END AS abstract
FROM indexes LEFT JOIN texts USING (paper_id)
