SELECT *, score_sum / nullif(sum(score_sum) OVER (PARTITION BY journal_id), 0) AS normalized_score
FROM (
    SELECT journal_id, subject_id, count(*) AS n_tags,
           sum(CASE WHEN isfinite(score) THEN score ELSE 0 END) AS score_sum
    FROM papers JOIN paper_subjects USING (paper_id)
    WHERE journal_id <> ''
    GROUP BY journal_id, subject_id
)
