-- uses: work_versions
WITH texts AS (
    SELECT line_no, string_agg(entry.key, ' ' ORDER BY place, entry.key) AS abstract
    FROM (SELECT line_no, entry, unnest(entry.value) AS place
          FROM (SELECT line_no, unnest(map_entries(w.abstract_inverted_index)) AS entry FROM work_versions))
    WHERE place IS NOT NULL
    GROUP BY line_no
)
SELECT work_id, line_no, w.updated_date AS updated_date,
       nullif(lower(replace(w.doi, 'https://doi.example/', '')), '') AS doi, w.ids.catalog AS catalog_id,
       w.title AS title, w.publication_year AS publication_year, w.host_venue.display_name AS venue,
       w.is_retracted AS is_retracted, w.cited_by_count AS cited_by_count,
       CAST(coalesce(len(w.authorships), 0) AS INTEGER) AS n_authors, coalesce(abstract, '') AS abstract
FROM work_versions LEFT JOIN texts USING (line_no)
QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY w.updated_date DESC NULLS LAST, line_no DESC) = 1
