-- uses: named_ids
SELECT p.paper_id, coalesce(abstract_index <> '', false) AS has_abstract,
       (SELECT count(*) FROM paper_references r WHERE r.paper_id = p.paper_id) AS n_references,
       (SELECT count(*) FROM paper_subjects s WHERE s.paper_id = p.paper_id) AS n_subjects,
       (SELECT count(*) FROM paper_authors a WHERE a.paper_id = p.paper_id) AS n_author_rows,
       (SELECT count(DISTINCT author_id) FROM paper_authors a JOIN authors USING (author_id)
        WHERE a.paper_id = p.paper_id) AS n_authors
FROM papers p LEFT JOIN named_ids ON text = journal_id
WHERE pub_year > 2000 AND (
    id IN (SELECT term_id FROM catalog_terms WHERE kind = 'journal' ORDER BY term_rank NULLS LAST, term_id LIMIT 8)
    OR conference_id IN (SELECT term_id FROM catalog_terms WHERE kind = 'conference'
                         ORDER BY term_rank NULLS LAST, term_id LIMIT 4))
