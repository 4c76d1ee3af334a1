SELECT DISTINCT library_id, title, CAST(len(pids) AS INTEGER) AS n_pids,
       list_sort(list_distinct([p.scheme FOR p IN pids])) AS schemes,
       list_sort(list_distinct([p.value FOR p IN pids IF p.scheme = 'doi'])) AS dois
FROM library_papers
WHERE len(pids) > 1 AND list_contains([p.scheme FOR p IN pids], 'doi')
