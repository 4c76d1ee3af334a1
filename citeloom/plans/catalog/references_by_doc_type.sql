SELECT doc_type, count(DISTINCT paper_id) AS n_papers, count(cited_id) AS n_references,
       min(paper_rank) AS min_rank, max(paper_rank) AS max_rank
FROM papers LEFT JOIN paper_references USING (paper_id)
GROUP BY doc_type
