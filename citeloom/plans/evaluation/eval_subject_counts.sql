-- uses: eval_paper_match
SELECT list_name, subject_name, count(*) AS n_entries
FROM (SELECT list_name, unnest(subject_names) AS subject_name FROM eval_paper_match)
GROUP BY list_name, subject_name
HAVING count(*) > 1
