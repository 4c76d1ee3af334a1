-- uses: document_topic_vectors, distinct_library
SELECT library_id, paper_id, cosines[1] AS cos_topic, cosines[2] AS cos_own, cosines[3] AS cos_blend,
       list_distance(embedding, own_vector) AS distance_own,
       CASE WHEN own_vector IS NOT NULL THEN [embedding[i] + own_vector[i] FOR i IN range(1, 17)] END AS sum_own
FROM (
    SELECT *, [CASE WHEN v IS NULL THEN 0
                    ELSE coalesce(list_dot_product(embedding, v) / nullif(
                        sqrt(list_dot_product(embedding, embedding) * list_dot_product(v, v)), 0), -1)
               END FOR v IN [topic_mean, own_vector, blend]] AS cosines
    FROM distinct_library LEFT JOIN document_topic_vectors ON paper_id = named_id
    WHERE len(embedding) = 16 AND len([x FOR x IN embedding IF isfinite(x)]) = 16
)
