-- uses: evaluation_rows, distinct_library, paper_subject_levels
WITH entries AS (
    SELECT DISTINCT ON (list_name, entry) * FROM evaluation_rows ORDER BY list_name, entry, row_no
), candidates AS (
    SELECT row_no, library_id FROM entries JOIN distinct_library ON library_id = entry
    UNION
    SELECT row_no, library_id
    FROM entries e JOIN distinct_library l ON lower(l.title) = lower(e.title) AND l.pub_year = e.pub_year
    WHERE list_has_any(flatten([a.ids FOR a IN l.authors]), author_ids)
)
SELECT list_name, entry, coalesce(library_id = entry, false) AS by_id, library_id, l.catalog_id,
       lower(l.doi) AS doi, venue, [a.name FOR a IN l.authors] AS author_names,
       coalesce(subject_names, []) AS subject_names
FROM entries LEFT JOIN candidates USING (row_no) LEFT JOIN distinct_library l USING (library_id)
LEFT JOIN paper_subject_levels ON paper_id = named_id
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY l.catalog_id DESC NULLS LAST, library_id) = 1
