-- uses: topic_corpus_expand, abstract_text_rebuild
SELECT paper_id, paper_rank, doi, doc_type, normalized_title, pub_year, publisher,
       j.normalized_name AS journal_name, j.issn, j.term_rank AS journal_rank,
       c.normalized_name AS conference_name, c.term_rank AS conference_rank, abstract
FROM papers JOIN topic_corpus_expand USING (paper_id) JOIN abstract_text_rebuild USING (paper_id)
LEFT JOIN named_ids ON text = journal_id
LEFT JOIN catalog_terms j ON j.term_id = id AND j.kind = 'journal'
LEFT JOIN catalog_terms c ON c.term_id = conference_id AND c.kind = 'conference'
