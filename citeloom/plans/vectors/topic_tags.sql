SELECT paper_id, score, topic_no, topic_vector
FROM paper_subjects JOIN catalog_terms ON term_id = subject_id AND kind = 'subject'
WHERE isfinite(score) AND score > 0 AND topic_no BETWEEN 1 AND 599
  AND len(topic_vector) = 16 AND len([x FOR x IN topic_vector IF isfinite(x)]) = 16
