-- uses: topic_corpus_expand
SELECT paper_id, n_citing FROM topic_corpus_expand WHERE NOT in_core
