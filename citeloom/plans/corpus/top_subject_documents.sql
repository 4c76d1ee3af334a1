-- uses: paper_documents
SELECT * FROM paper_documents
WHERE paper_id IN (
    SELECT paper_id FROM paper_subjects
    WHERE subject_id IN (SELECT term_id FROM catalog_terms
                         WHERE kind = 'subject' AND subject_level > 1 AND paper_count > 1000 AND paper_count < 4000
                         ORDER BY paper_count DESC, term_id LIMIT 100))
