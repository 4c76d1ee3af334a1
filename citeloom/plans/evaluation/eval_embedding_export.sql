-- uses: evaluation_rows, distinct_library, topic_tags
WITH scores AS (
    SELECT row_no, list_name, entry, topic_no, sum(score) AS score
    FROM evaluation_rows JOIN distinct_library ON library_id = trim(entry, ' ')
    JOIN topic_tags ON paper_id = named_id
    GROUP BY ALL
)
SELECT row_no, list_name, entry, [coalesce(by_topic[k], 0) / length FOR k IN range(600)] AS embedding
FROM (SELECT row_no, list_name, entry, map(list(topic_no::BIGINT), list(score)) AS by_topic,
             sqrt(sum(score * score)) AS length
      FROM scores GROUP BY ALL)
