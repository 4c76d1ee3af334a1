-- uses: topic_corpus_expand
SELECT paper_id, 'subject' AS facet, subject_id AS facet_id, normalized_name AS name, subject_level, score
FROM topic_corpus_expand JOIN paper_subjects USING (paper_id)
JOIN catalog_terms ON term_id = subject_id AND kind = 'subject'
UNION ALL
SELECT paper_id, 'author', author_id, NULL, NULL, NULL
FROM topic_corpus_expand JOIN paper_authors USING (paper_id)
WHERE in_core
