-- uses: triplet_paper_subset, distinct_library
WITH sources AS (
    SELECT pub_year, study_fields, len(in_citations)::INTEGER AS n_in, len(out_citations)::INTEGER AS n_out
    FROM distinct_library
    WHERE library_id IN (SELECT library_id FROM triplet_paper_subset WHERE is_source)
), members(dimension, value, n_in, n_out) AS (
    SELECT 'all', 'all', n_in, n_out FROM sources
    UNION ALL SELECT 'year', coalesce(pub_year::VARCHAR, 'unknown'), n_in, n_out FROM sources
    UNION ALL SELECT 'field', unnest(study_fields), n_in, n_out FROM sources
)
SELECT dimension, value, count(*) AS n_papers, avg(n_in) AS avg_in, min(n_in) AS min_in, max(n_in) AS max_in,
       avg(n_out) AS avg_out, min(n_out) AS min_out, max(n_out) AS max_out
FROM members
WHERE value IS NOT NULL
GROUP BY dimension, value
