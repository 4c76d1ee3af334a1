-- uses: distinct_library
WITH delivered AS (
    SELECT 'catalog' AS model, paper_id::VARCHAR AS entity_id, paper_vector AS vector FROM papers
    UNION ALL SELECT 'library', library_id, embedding FROM distinct_library
    UNION ALL SELECT 'wide', vec_id::VARCHAR, embedding::DOUBLE[] FROM embeddings
), commonest AS (
    SELECT model, len(vector)::INT AS dimension FROM delivered WHERE len(vector) > 0 GROUP BY model, dimension
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, dimension DESC) = 1
), judged AS (
    SELECT *, sqrt(abs(list_sum([x * x FOR x IN vector IF isfinite(x)]))) AS length, CASE
        WHEN coalesce(len(vector), 0) = 0 THEN 'missing'
        WHEN len(vector) <> dimension THEN 'wrong_length'
        WHEN len([x FOR x IN vector IF isfinite(x)]) < dimension THEN 'not_finite'
        WHEN len([x FOR x IN vector IF x <> 0]) = 0 THEN 'zero' ELSE 'ok' END AS status
    FROM delivered LEFT JOIN commonest USING (model)
)
SELECT model, entity_id, dimension, status, if(status = 'ok', [x / length FOR x IN vector], NULL) AS unit_vector
FROM judged
