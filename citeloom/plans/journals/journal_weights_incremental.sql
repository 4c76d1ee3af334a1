SELECT journal_id, subject_id, count(*) AS n_tags,
       count(*) / sum(count(*)) OVER (PARTITION BY journal_id) AS weight, max(created_date) AS last_created
FROM papers JOIN paper_subjects USING (paper_id)
WHERE journal_id <> ''
GROUP BY journal_id, subject_id
