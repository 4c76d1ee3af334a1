-- uses: journal_top_papers
SELECT journal_id, subject_id, count(*) AS n_tags,
       count(*) / sum(count(*)) OVER (PARTITION BY journal_id) AS weight
FROM journal_top_papers JOIN paper_subjects USING (paper_id)
GROUP BY journal_id, subject_id
