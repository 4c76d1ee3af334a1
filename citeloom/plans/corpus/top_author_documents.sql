-- uses: paper_documents
SELECT * FROM paper_documents
WHERE paper_id IN (
    SELECT paper_id FROM paper_authors
    WHERE author_id IN (SELECT author_id FROM authors WHERE paper_count > 100 AND paper_count < 500
                        ORDER BY paper_count DESC, author_id LIMIT 5000))
