-- uses: named_ids
WITH checked(link, value, found) AS (
    SELECT 'paper_authors.paper_id', paper_id::VARCHAR, paper_id IN (SELECT paper_id FROM papers)
    FROM paper_authors
    UNION ALL
    SELECT 'paper_references.paper_id', paper_id::VARCHAR, paper_id IN (SELECT paper_id FROM papers)
    FROM paper_references
    UNION ALL
    SELECT 'paper_references.cited_id', cited_id::VARCHAR, cited_id IN (SELECT paper_id FROM papers)
    FROM paper_references
    UNION ALL
    SELECT 'paper_subjects.paper_id', paper_id::VARCHAR, paper_id IN (SELECT paper_id FROM papers)
    FROM paper_subjects
    UNION ALL
    SELECT 'paper_authors.author_id', author_id::VARCHAR, author_id IN (SELECT author_id FROM authors)
    FROM paper_authors
    UNION ALL
    SELECT 'paper_subjects.subject_id', subject_id::VARCHAR,
           subject_id IN (SELECT term_id FROM catalog_terms WHERE kind = 'subject')
    FROM paper_subjects
    UNION ALL
    SELECT 'papers.journal_id', nullif(journal_id, ''),
           id IN (SELECT term_id FROM catalog_terms WHERE kind = 'journal')
    FROM papers LEFT JOIN named_ids ON text = journal_id
    UNION ALL
    SELECT 'papers.conference_id', conference_id::VARCHAR,
           conference_id IN (SELECT term_id FROM catalog_terms WHERE kind = 'conference')
    FROM papers
    UNION ALL
    SELECT 'paper_authors.affiliation_id', affiliation_id::VARCHAR,
           affiliation_id IN (SELECT catalog_id FROM organisations WHERE catalog_id <> 0)
    FROM paper_authors
), links(link) AS (
    VALUES ('paper_authors.paper_id'), ('paper_references.paper_id'), ('paper_references.cited_id'),
           ('paper_subjects.paper_id'), ('paper_authors.author_id'), ('paper_subjects.subject_id'),
           ('papers.journal_id'), ('papers.conference_id'), ('paper_authors.affiliation_id')
)
SELECT links.link, count(checked.link) AS n_rows, count(value) AS n_filled,
       count(value) FILTER (found IS NOT TRUE) AS n_dangling,
       count(DISTINCT value) FILTER (found IS NOT TRUE) AS n_dangling_values
FROM links LEFT JOIN checked ON checked.link = links.link
GROUP BY links.link
