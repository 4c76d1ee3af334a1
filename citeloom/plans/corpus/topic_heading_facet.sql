-- uses: topic_corpus_expand
SELECT * FROM paper_headings WHERE paper_id IN (SELECT paper_id FROM topic_corpus_expand)
