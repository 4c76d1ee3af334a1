-- uses: works_author_rows, library_author_rows
WITH met AS (
    SELECT 1 AS stage, w.work_id, w.position, w.name, l
    FROM works_author_rows w JOIN library_author_rows l ON l.catalog_id = w.catalog_id
    UNION ALL
    SELECT 2, w.work_id, w.position, w.name, l FROM works_author_rows w JOIN library_author_rows l ON l.doi = w.doi
), candidates AS (
    SELECT work_id, position, stage, l.library_id AS library_id, l.position AS library_position,
           l.library_author_id AS library_author_id, l.name AS library_name, distance, same_sound, similarity
    FROM met JOIN name_keys a ON a.name = met.name
    JOIN name_keys b ON b.name = met.l.name, LATERAL (/* include: name_measures */)
    WHERE loose
    QUALIFY stage = min(stage) OVER (PARTITION BY work_id, position)
)
SELECT work_id, position, author_id, doi, person_id, name, stage, library_id, library_position,
       library_author_id, library_name, CAST(distance AS INTEGER) AS distance
FROM works_author_rows LEFT JOIN candidates USING (work_id, position)
QUALIFY row_number() OVER (
    PARTITION BY work_id, author_id
    ORDER BY distance NULLS LAST, same_sound DESC, similarity DESC, position, library_id, library_position) = 1
