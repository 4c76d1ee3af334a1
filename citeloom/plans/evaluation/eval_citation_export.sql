-- uses: evaluation_rows
SELECT DISTINCT library_id, title, abstract, in_citations, out_citations
FROM library_papers
WHERE library_id IN (SELECT entry FROM evaluation_rows)
