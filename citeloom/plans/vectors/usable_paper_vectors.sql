SELECT paper_id, paper_vector FROM papers
WHERE len(paper_vector) = 16 AND len([x FOR x IN paper_vector IF isfinite(x)]) = 16
