-- uses: topic_tags, usable_paper_vectors
WITH means AS (
    SELECT paper_id, list(mean ORDER BY i) AS topic_mean
    FROM (SELECT paper_id, i, sum(topic_vector[i] * score) / sum(score) AS mean
          FROM topic_tags, range(1, 17) places(i) GROUP BY ALL)
    GROUP BY paper_id
), blended AS (
    SELECT paper_id, topic_mean, paper_vector AS own_vector,
           [coalesce(0.4 * topic_mean[i] + 0.6 * paper_vector[i], topic_mean[i]) FOR i IN range(1, 17)] AS blend
    FROM means LEFT JOIN usable_paper_vectors USING (paper_id)
)
SELECT * EXCLUDE (cosines), cosines[1] AS cos_topic_own, cosines[2] AS cos_topic_blend, cosines[3] AS cos_own_blend
FROM (
    SELECT *, [CASE WHEN v[1] IS NULL OR v[2] IS NULL THEN 0
                    ELSE round(list_dot_product(v[1], v[2])
                               / nullif(sqrt(list_dot_product(v[1], v[1]) * list_dot_product(v[2], v[2])), 0), 2) END
               FOR v IN [[topic_mean, own_vector], [topic_mean, blend], [own_vector, blend]]] AS cosines
    FROM blended
)
