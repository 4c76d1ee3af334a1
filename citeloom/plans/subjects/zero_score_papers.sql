WITH weightless AS (
    SELECT paper_id, subject_id, display_name AS subject_name
    FROM paper_subjects JOIN catalog_terms ON term_id = subject_id
    WHERE kind = 'subject' AND score = 0
)
SELECT paper_id, subject_id, subject_name, count(*) AS n_tags, title, pub_year
FROM weightless JOIN papers USING (paper_id)
WHERE subject_id = (SELECT subject_id FROM weightless GROUP BY subject_id ORDER BY count(*) DESC, subject_id LIMIT 1)
GROUP BY ALL
