-- The document of every paper that has authors, subjects and an abstract.
-- uses: named_ids, abstract_text_rebuild
SELECT paper_id, normalized_title, doi, pub_year, j.display_name AS journal_name,
       c.display_name AS conference_name, team AS authors, subjects, abstract
FROM papers
JOIN abstract_text_rebuild USING (paper_id)
JOIN (SELECT paper_id, list(struct_pack(author_id, display_name, paper_count) ORDER BY author_id) AS team
      FROM paper_authors JOIN authors USING (author_id)
      GROUP BY paper_id) USING (paper_id)
JOIN (SELECT paper_id,
             list(struct_pack(subject_id, normalized_name, subject_level, paper_count) ORDER BY subject_id) AS subjects
      FROM paper_subjects JOIN catalog_terms ON term_id = subject_id AND kind = 'subject'
      GROUP BY paper_id) USING (paper_id)
LEFT JOIN named_ids ON text = journal_id
LEFT JOIN catalog_terms j ON j.term_id = id AND j.kind = 'journal'
LEFT JOIN catalog_terms c ON c.term_id = conference_id AND c.kind = 'conference'
WHERE abstract IS NOT NULL
