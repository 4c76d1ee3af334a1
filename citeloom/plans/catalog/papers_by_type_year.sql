SELECT pub_year, doc_type, count(*) AS n_papers,
       CAST(sum(count(*)) OVER (PARTITION BY pub_year) AS BIGINT) AS year_total
FROM papers
WHERE pub_year > 2011 AND doc_type <> 'Patent'
GROUP BY pub_year, doc_type
