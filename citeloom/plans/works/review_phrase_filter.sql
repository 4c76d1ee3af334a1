-- uses: works_dump_load
SELECT work_id, title, publication_year,
       contains(lower(abstract), 'evidence review')::INTEGER
       + contains(lower(abstract), 'evidence reports agency for healthcare research and quality')::INTEGER
       + contains(lower(abstract), 'cochrane collaboration')::INTEGER
       + starts_with(lower(abstract), 'cochrane review')::INTEGER
       + contains(abstract, '(evidence synthesis')::INTEGER
       + contains(abstract, 'systematic review')::INTEGER
       + contains(abstract, 'systematic overview)')::INTEGER
       + contains(abstract, 'ystematic literature review')::INTEGER
       + contains(abstract, 'systematically reviewed')::INTEGER
       + contains(abstract, 'systematically review')::INTEGER
       + contains(abstract, 'systemic review')::INTEGER AS n_phrases
FROM works_dump_load
WHERE n_phrases > 0
