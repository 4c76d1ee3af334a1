-- uses: works_author_rows, library_author_rows
SELECT count(DISTINCT work_id) AS n_works,
       count(DISTINCT work_id) FILTER (doi IS NOT NULL) AS n_with_doi,
       count(DISTINCT work_id) FILTER (catalog_id IS NOT NULL) AS n_with_catalog_id,
       count(DISTINCT work_id) FILTER (by_doi) AS n_by_doi,
       count(DISTINCT work_id) FILTER (by_id) AS n_by_catalog_id,
       count(DISTINCT work_id) FILTER (by_doi OR by_id) AS n_by_either
FROM (SELECT *, doi IN (SELECT doi FROM library_author_rows) AS by_doi,
             catalog_id IN (SELECT catalog_id FROM library_author_rows) AS by_id
      FROM works_author_rows)
