-- uses: topic_corpus_expand
SELECT row_no, entry, l.title, l.doi, paper_id, normalized_title, doc_type, p.pub_year, publisher, paper_rank
FROM topic_rows l
FULL JOIN (SELECT * FROM papers JOIN topic_corpus_expand USING (paper_id)) p ON paper_id = named_id
