-- uses: distinct_library
SELECT library_id, paper_id, p.title, p.pub_year, embedding
FROM distinct_library JOIN papers p ON paper_id = named_id
WHERE len(embedding) = 16 AND len([x FOR x IN embedding IF isfinite(x)]) = 16 AND list_max(embedding) <> 0
