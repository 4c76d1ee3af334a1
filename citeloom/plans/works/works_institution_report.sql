-- uses: works_dump_load, works_author_rows, review_phrase_filter
WITH named AS (
    SELECT work_id, author_id, unnest(institution_ids) AS institution_id FROM works_author_rows
), belonging AS (
    SELECT work_id, institution_id, list(author_id) AS authors, count(*) OVER (PARTITION BY work_id) AS n_institutions
    FROM named GROUP BY work_id, institution_id
)
SELECT institution_id, publication_year, count(*) AS n_works, len(list_distinct(flatten(list(authors)))) AS n_authors,
       count(*) FILTER (n_institutions > 1) AS n_joint,
       count(*) FILTER (work_id IN (SELECT work_id FROM review_phrase_filter)) AS n_reviews,
       count(*) FILTER (is_retracted) AS n_retracted, coalesce(sum(cited_by_count), 0)::BIGINT AS n_citations
FROM belonging JOIN works_dump_load USING (work_id) GROUP BY institution_id, publication_year
