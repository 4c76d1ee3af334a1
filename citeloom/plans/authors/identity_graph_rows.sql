-- uses: person_id_link
SELECT paper_id, author_id, affiliation_id, author_seq, library_id, library_author_id, person_id
FROM paper_authors JOIN person_id_link USING (paper_id, author_id)
