-- uses: person_id_link
SELECT unnest(['paper_id', 'author_id', 'doi', 'library_id', 'library_author_id', 'person_id']) AS column_name,
       count(*) AS n_rows,
       unnest([count(paper_id), count(author_id), count(doi), count(nullif(library_id, '')),
               count(library_author_id), count(person_id)]) AS n_filled,
       unnest([count(DISTINCT paper_id), count(DISTINCT author_id), count(DISTINCT doi),
               count(DISTINCT nullif(library_id, '')), count(DISTINCT library_author_id),
               count(DISTINCT person_id)]) AS n_distinct
FROM person_id_link
