SELECT journal_id, paper_id, subject_id, paper_rank, pub_year,
       count(*) OVER (PARTITION BY journal_id) AS group_rows
FROM papers JOIN paper_subjects USING (paper_id)
WHERE journal_id <> ''
