-- uses: eval_paper_match
SELECT scope AS list_name, count(DISTINCT entry) AS n_entries,
       count(DISTINCT entry) FILTER (library_id IS NOT NULL) AS n_matched,
       count(DISTINCT entry) FILTER (len(author_names) > 0) AS n_with_authors,
       count(DISTINCT entry) FILTER (venue <> '') AS n_with_venue,
       count(DISTINCT entry) FILTER (len(subject_names) > 0) AS n_with_subjects
FROM (VALUES ('eval_cite'), ('eval_recommend'), ('eval_classify'), ('all')) scopes(scope)
LEFT JOIN eval_paper_match m ON scope IN (m.list_name, 'all')
GROUP BY scope
