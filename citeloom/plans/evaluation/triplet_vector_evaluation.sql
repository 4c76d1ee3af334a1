-- uses: distinct_library, document_topic_vectors
WITH triplets AS (
    SELECT DISTINCT list_name, string_split(entry, '|')[1:3] AS ids FROM paper_lists
    WHERE len(ids) = 3 AND NOT list_contains(ids, '')
), offered AS (
    SELECT library_id, unnest(['library', 'own', 'topic', 'blend']) AS model,
           unnest([embedding, own_vector, topic_mean, blend]) AS vector
    FROM distinct_library LEFT JOIN document_topic_vectors
        ON paper_id = try_cast(regexp_extract(catalog_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT)
), vectors AS (
    SELECT library_id, map(list(model), list(vector)) AS by_model FROM offered
    WHERE len(vector) = 16 AND len([x FOR x IN vector IF isfinite(x)]) = 16 AND len([x FOR x IN vector IF x <> 0]) > 0
    GROUP BY library_id
), described AS (
    SELECT list_name, unnest(map_keys(s.by_model)) AS model, s.by_model AS s, c.by_model AS c, o.by_model AS o
    FROM triplets JOIN vectors s ON s.library_id = ids[1] JOIN vectors c ON c.library_id = ids[2]
    JOIN vectors o ON o.library_id = ids[3]
), scored AS (
    SELECT list_name, model,
           list_cosine_similarity(s[model], c[model]) - list_cosine_similarity(s[model], o[model]) AS margin
    FROM described
)
SELECT h.list_name, h.model, (SELECT count(*) FROM triplets t WHERE t.list_name = h.list_name) AS n_triplets,
       count(margin) AS n_scored, count(*) FILTER (margin > 1e-9) AS n_right,
       n_right / nullif(n_scored, 0) AS accuracy, avg(margin) AS mean_margin
FROM (FROM unnest(['train', 'val']) l(list_name), unnest(['library', 'own', 'topic', 'blend']) m(model)) h
LEFT JOIN scored USING (list_name, model) GROUP BY h.list_name, h.model
