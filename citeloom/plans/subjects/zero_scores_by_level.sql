SELECT subject_level, count(*) AS n_tags, count(DISTINCT paper_id) AS n_papers
FROM paper_subjects JOIN catalog_terms ON term_id = subject_id
WHERE kind = 'subject' AND score = 0
GROUP BY subject_level
